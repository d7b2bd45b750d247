-- Order codes whose sales total differs between the detail-store and dimension-layer facts.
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
dds AS (
    SELECT o.order_id, CAST(sum(o.sales * m.m) AS DECIMAL(38,4)) AS sales
    FROM order_lines o JOIN multiplier m ON o.product_id = m.product_id
    GROUP BY o.order_id
),
order_rows AS (
    SELECT order_id, count(*) AS k
    FROM (SELECT DISTINCT order_id, order_date, ship_date FROM order_lines)
    GROUP BY order_id
),
tuples AS (
    SELECT DISTINCT order_id, product_id, sales, quantity, discount, profit FROM order_lines
),
dm AS (
    SELECT t.order_id, CAST(sum(t.sales) * any_value(r.k) AS DECIMAL(38,4)) AS sales
    FROM tuples t JOIN order_rows r ON t.order_id = r.order_id
    GROUP BY t.order_id
)
SELECT coalesce(dds.order_id, dm.order_id) AS order_code, dds.sales AS dds_sales, dm.sales AS dm_sales
FROM dds
FULL OUTER JOIN dm ON dds.order_id = dm.order_id
WHERE dds.sales IS DISTINCT FROM dm.sales
