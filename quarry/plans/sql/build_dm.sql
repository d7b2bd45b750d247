-- Row counts of the 21 dimension-layer tables and both audits built from staging. Every
-- order link and the fact repeat once per order row (distinct date pair) of a code.
WITH order_rows AS (
    SELECT order_id, count(*) AS k
    FROM (SELECT DISTINCT order_id, order_date, ship_date FROM order_lines)
    GROUP BY order_id
),
per_code AS (
    SELECT o.order_id,
           any_value(r.k) AS k,
           count(DISTINCT o.ship_mode) AS ship_modes,
           count(DISTINCT o.segment) AS segments,
           count(DISTINCT o.country) AS countries,
           count(DISTINCT o.city) AS cities,
           count(DISTINCT o.state) AS states,
           count(DISTINCT o.postal_code) AS postal_codes,
           count(DISTINCT o.region) AS regions
    FROM order_lines o
    JOIN order_rows r ON o.order_id = r.order_id
    GROUP BY o.order_id
),
tuples AS (
    SELECT order_id, count(*) AS n
    FROM (SELECT DISTINCT order_id, product_id, sales, quantity, discount, profit FROM order_lines)
    GROUP BY order_id
)
SELECT 'ship_modes' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT ship_mode FROM order_lines)) AS row_count
UNION ALL SELECT 'customers', (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name FROM order_lines))
UNION ALL SELECT 'segment', (SELECT count(*) FROM (SELECT DISTINCT segment FROM order_lines))
UNION ALL SELECT 'country', (SELECT count(*) FROM (SELECT DISTINCT country FROM order_lines))
UNION ALL SELECT 'city', (SELECT count(*) FROM (SELECT DISTINCT city FROM order_lines))
UNION ALL SELECT 'state', (SELECT count(*) FROM (SELECT DISTINCT state FROM order_lines))
UNION ALL SELECT 'region', (SELECT count(*) FROM (SELECT DISTINCT region FROM order_lines))
UNION ALL SELECT 'product_category', (SELECT count(*) FROM (SELECT DISTINCT category FROM order_lines))
UNION ALL SELECT 'product_subcategory', (SELECT count(*) FROM (SELECT DISTINCT subcategory FROM order_lines))
UNION ALL SELECT 'link_product_category_product_subcategory',
    (SELECT count(*) FROM (SELECT DISTINCT category, subcategory FROM order_lines))
UNION ALL SELECT 'product', (SELECT count(*) FROM (SELECT DISTINCT product_id FROM order_lines))
UNION ALL SELECT 'orders', (SELECT CAST(sum(k) AS BIGINT) FROM order_rows)
UNION ALL SELECT 'link_orders_products',
    (SELECT CAST(sum(t.n * r.k) AS BIGINT) FROM tuples t JOIN order_rows r ON t.order_id = r.order_id)
UNION ALL SELECT 'postal_codes', (SELECT count(DISTINCT postal_code) FROM order_lines)
UNION ALL SELECT 'link_order_ship_mode', (SELECT CAST(sum(k * ship_modes) AS BIGINT) FROM per_code)
UNION ALL SELECT 'link_order_segment', (SELECT CAST(sum(k * segments) AS BIGINT) FROM per_code)
UNION ALL SELECT 'link_order_country', (SELECT CAST(sum(k * countries) AS BIGINT) FROM per_code)
UNION ALL SELECT 'link_order_city', (SELECT CAST(sum(k * cities) AS BIGINT) FROM per_code)
UNION ALL SELECT 'link_order_state', (SELECT CAST(sum(k * states) AS BIGINT) FROM per_code)
UNION ALL SELECT 'link_order_postal_cd', (SELECT CAST(sum(k * postal_codes) AS BIGINT) FROM per_code)
UNION ALL SELECT 'link_order_region', (SELECT CAST(sum(k * regions) AS BIGINT) FROM per_code)
UNION ALL SELECT 'audit_product_duplicates', 0
UNION ALL SELECT 'audit_order_duplicates', (SELECT count(*) FROM order_rows WHERE k > 1)
