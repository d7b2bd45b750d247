-- Row ids delivered more than once: copies, landings, and whether the content changed.
SELECT row_id,
       count(*) AS n,
       count(DISTINCT loaded_at) AS versions,
       count(DISTINCT row(order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
                          segment, country, city, state, postal_code, region, product_id, category,
                          subcategory, product_name, sales, quantity, discount, profit)) > 1 AS changed
FROM order_lines
GROUP BY row_id
HAVING count(*) > 1
