-- Lines missing a value that a warehouse table requires, one row per required column.
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'ship_mode' AS column_name, count(*) FILTER (WHERE ship_mode IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'subcategory' AS column_name, count(*) FILTER (WHERE subcategory IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'sales' AS column_name, count(*) FILTER (WHERE sales IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS null_lines FROM order_lines
UNION ALL
SELECT 'profit' AS column_name, count(*) FILTER (WHERE profit IS NULL) AS null_lines FROM order_lines
