-- Lines whose text, trailing spaces aside, is longer than its dimension-layer column.
SELECT 'customer_id' AS column_name, CAST(16 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(customer_id)) > 16) AS violating_lines FROM order_lines
UNION ALL
SELECT 'segment' AS column_name, CAST(32 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(segment)) > 32) AS violating_lines FROM order_lines
UNION ALL
SELECT 'country' AS column_name, CAST(32 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(country)) > 32) AS violating_lines FROM order_lines
UNION ALL
SELECT 'city' AS column_name, CAST(32 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(city)) > 32) AS violating_lines FROM order_lines
UNION ALL
SELECT 'state' AS column_name, CAST(32 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(state)) > 32) AS violating_lines FROM order_lines
UNION ALL
SELECT 'region' AS column_name, CAST(32 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(region)) > 32) AS violating_lines FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, CAST(32 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(product_id)) > 32) AS violating_lines FROM order_lines
UNION ALL
SELECT 'customer_name' AS column_name, CAST(64 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(customer_name)) > 64) AS violating_lines FROM order_lines
UNION ALL
SELECT 'order_id' AS column_name, CAST(64 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(order_id)) > 64) AS violating_lines FROM order_lines
UNION ALL
SELECT 'ship_mode' AS column_name, CAST(64 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(ship_mode)) > 64) AS violating_lines FROM order_lines
UNION ALL
SELECT 'postal_code' AS column_name, CAST(64 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(postal_code)) > 64) AS violating_lines FROM order_lines
UNION ALL
SELECT 'category' AS column_name, CAST(64 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(category)) > 64) AS violating_lines FROM order_lines
UNION ALL
SELECT 'subcategory' AS column_name, CAST(64 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(subcategory)) > 64) AS violating_lines FROM order_lines
UNION ALL
SELECT 'product_name' AS column_name, CAST(256 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(rtrim(product_name)) > 256) AS violating_lines FROM order_lines
