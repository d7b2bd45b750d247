-- Lines whose discount, rounded half away from zero to two decimals, reaches 10 in magnitude.
SELECT row_id, loaded_at, discount
FROM order_lines
WHERE abs(round(discount, 2)) >= 10
