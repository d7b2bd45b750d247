-- Rows, nulls and exact distinct non-null values of every staging column.
SELECT 'row_id' AS column_name, count(*) AS total_rows, count(*) - count(row_id) AS null_count, count(DISTINCT row_id) AS distinct_count FROM order_lines
UNION ALL
SELECT 'order_id' AS column_name, count(*) AS total_rows, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM order_lines
UNION ALL
SELECT 'order_date' AS column_name, count(*) AS total_rows, count(*) - count(order_date) AS null_count, count(DISTINCT order_date) AS distinct_count FROM order_lines
UNION ALL
SELECT 'ship_date' AS column_name, count(*) AS total_rows, count(*) - count(ship_date) AS null_count, count(DISTINCT ship_date) AS distinct_count FROM order_lines
UNION ALL
SELECT 'ship_mode' AS column_name, count(*) AS total_rows, count(*) - count(ship_mode) AS null_count, count(DISTINCT ship_mode) AS distinct_count FROM order_lines
UNION ALL
SELECT 'customer_id' AS column_name, count(*) AS total_rows, count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM order_lines
UNION ALL
SELECT 'customer_name' AS column_name, count(*) AS total_rows, count(*) - count(customer_name) AS null_count, count(DISTINCT customer_name) AS distinct_count FROM order_lines
UNION ALL
SELECT 'segment' AS column_name, count(*) AS total_rows, count(*) - count(segment) AS null_count, count(DISTINCT segment) AS distinct_count FROM order_lines
UNION ALL
SELECT 'country' AS column_name, count(*) AS total_rows, count(*) - count(country) AS null_count, count(DISTINCT country) AS distinct_count FROM order_lines
UNION ALL
SELECT 'city' AS column_name, count(*) AS total_rows, count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count FROM order_lines
UNION ALL
SELECT 'state' AS column_name, count(*) AS total_rows, count(*) - count(state) AS null_count, count(DISTINCT state) AS distinct_count FROM order_lines
UNION ALL
SELECT 'postal_code' AS column_name, count(*) AS total_rows, count(*) - count(postal_code) AS null_count, count(DISTINCT postal_code) AS distinct_count FROM order_lines
UNION ALL
SELECT 'region' AS column_name, count(*) AS total_rows, count(*) - count(region) AS null_count, count(DISTINCT region) AS distinct_count FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, count(*) AS total_rows, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM order_lines
UNION ALL
SELECT 'category' AS column_name, count(*) AS total_rows, count(*) - count(category) AS null_count, count(DISTINCT category) AS distinct_count FROM order_lines
UNION ALL
SELECT 'subcategory' AS column_name, count(*) AS total_rows, count(*) - count(subcategory) AS null_count, count(DISTINCT subcategory) AS distinct_count FROM order_lines
UNION ALL
SELECT 'product_name' AS column_name, count(*) AS total_rows, count(*) - count(product_name) AS null_count, count(DISTINCT product_name) AS distinct_count FROM order_lines
UNION ALL
SELECT 'sales' AS column_name, count(*) AS total_rows, count(*) - count(sales) AS null_count, count(DISTINCT sales) AS distinct_count FROM order_lines
UNION ALL
SELECT 'quantity' AS column_name, count(*) AS total_rows, count(*) - count(quantity) AS null_count, count(DISTINCT quantity) AS distinct_count FROM order_lines
UNION ALL
SELECT 'discount' AS column_name, count(*) AS total_rows, count(*) - count(discount) AS null_count, count(DISTINCT discount) AS distinct_count FROM order_lines
UNION ALL
SELECT 'profit' AS column_name, count(*) AS total_rows, count(*) - count(profit) AS null_count, count(DISTINCT profit) AS distinct_count FROM order_lines
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS total_rows, count(*) - count(loaded_at) AS null_count, count(DISTINCT loaded_at) AS distinct_count FROM order_lines
