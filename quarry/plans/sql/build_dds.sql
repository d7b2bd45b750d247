-- Row counts of the seventeen detail-store tables built from staging.
WITH sub_category AS (
    SELECT DISTINCT subcategory, category FROM order_lines
),
product_rows AS (
    SELECT DISTINCT o.product_id, s.subcategory, s.category
    FROM order_lines o
    LEFT JOIN sub_category s ON o.subcategory = s.subcategory
),
multiplier AS (
    SELECT product_id, count(*) AS m FROM product_rows GROUP BY product_id
),
employees AS (
    SELECT DISTINCT p.person, r.region
    FROM (SELECT DISTINCT region FROM order_lines) r
    LEFT JOIN region_managers p ON p.region = r.region
),
employee_rows AS (
    SELECT DISTINCT o.order_id, e.person, e.region
    FROM (SELECT DISTINCT order_id, region FROM order_lines) o
    LEFT JOIN region_managers p ON p.region = o.region
    LEFT JOIN employees e ON e.person = p.person
),
customer_rows AS (
    SELECT DISTINCT customer_id, customer_name FROM order_lines
)
SELECT 'dict_country' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT country FROM order_lines)) AS row_count
UNION ALL SELECT 'dict_customer_segments', (SELECT count(*) FROM (SELECT DISTINCT segment FROM order_lines))
UNION ALL SELECT 'dict_product_category', (SELECT count(*) FROM (SELECT DISTINCT category FROM order_lines))
UNION ALL SELECT 'dict_product_sub_category', (SELECT count(*) FROM sub_category)
UNION ALL SELECT 'dict_property', 5
UNION ALL SELECT 'dict_region', (SELECT count(*) FROM (SELECT DISTINCT region FROM order_lines))
UNION ALL SELECT 'dict_ship_modes', (SELECT count(*) FROM (SELECT DISTINCT ship_mode FROM order_lines))
UNION ALL SELECT 'dict_state', (SELECT count(*) FROM (SELECT DISTINCT state FROM order_lines))
UNION ALL SELECT 'employee', (SELECT count(*) FROM employees)
UNION ALL SELECT 'orders', (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_lines))
UNION ALL SELECT 'products', (SELECT count(*) FROM product_rows)
UNION ALL SELECT 'dict_city', (SELECT count(*) FROM (SELECT DISTINCT city, country, state FROM order_lines))
UNION ALL SELECT 'customers', (SELECT count(*) FROM customer_rows)
UNION ALL SELECT 'order_properties',
    (SELECT count(*) FROM (SELECT DISTINCT order_id, postal_code FROM order_lines))
  + (SELECT count(*) FROM (SELECT DISTINCT order_id, order_date FROM order_lines))
  + (SELECT count(*) FROM (SELECT DISTINCT order_id, ship_date FROM order_lines))
  + (SELECT count(*) FROM employee_rows)
UNION ALL SELECT 'link_order_ship_mode', (SELECT count(*) FROM (SELECT DISTINCT order_id, ship_mode FROM order_lines))
UNION ALL SELECT 'link_order_customer', (
    SELECT count(*) FROM (
        SELECT DISTINCT o.order_id, c.customer_id, c.customer_name
        FROM order_lines o LEFT JOIN customer_rows c ON o.customer_id = c.customer_id))
UNION ALL SELECT 'link_order_product', (
    SELECT CAST(sum(m.m) AS BIGINT) FROM order_lines o JOIN multiplier m ON o.product_id = m.product_id)
