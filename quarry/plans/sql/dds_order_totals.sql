-- Detail-store fact per order code. A line becomes one fact row per product row of its
-- code; a code has one product row per distinct (subcategory dictionary row) that its
-- lines' subcategory names match, the dictionary holding each (subcategory, category).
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
)
SELECT o.order_id AS order_num,
       CAST(sum(m.m) AS BIGINT) AS fact_lines,
       CAST(sum(o.sales * m.m) AS DECIMAL(38,4)) AS sales
FROM order_lines o
JOIN multiplier m ON o.product_id = m.product_id
GROUP BY o.order_id
