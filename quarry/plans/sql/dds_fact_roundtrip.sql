-- Staging tuples whose count differs from their count in the detail-store fact, where
-- each line appears once per product row of its product code.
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
staged AS (
    SELECT order_id, product_id, sales, quantity, profit, count(*) AS staging_rows
    FROM order_lines
    GROUP BY order_id, product_id, sales, quantity, profit
)
SELECT s.order_id, s.product_id, s.sales, s.quantity, s.profit,
       s.staging_rows, s.staging_rows * m.m AS fact_rows
FROM staged s
JOIN multiplier m ON s.product_id = m.product_id
WHERE s.staging_rows <> s.staging_rows * m.m
