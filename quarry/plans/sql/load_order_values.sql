-- The values known of each order: distinct postal codes and dates of its lines, its number of lines and its sales.
SELECT DISTINCT order_id AS order_num, 'postal_code' AS property_name, postal_code AS value_text,
       NULL::DATE AS value_date, NULL::BIGINT AS value_int, NULL::DECIMAL(38,4) AS value_numeric
FROM order_lines
UNION ALL SELECT DISTINCT order_id, 'order_date', NULL, order_date, NULL, NULL FROM order_lines
UNION ALL SELECT DISTINCT order_id, 'ship_date', NULL, ship_date, NULL, NULL FROM order_lines
UNION ALL SELECT order_id, 'lines', NULL, NULL, count(*), NULL FROM order_lines GROUP BY order_id
UNION ALL SELECT order_id, 'sales', NULL, NULL, NULL, sum(sales) FROM order_lines GROUP BY order_id
