-- Detail-store fact lines and sales per (category, subcategory): each line counts once per
-- product row of its code, under that row's subcategory and the subcategory's category.
WITH sub_category AS (
    SELECT DISTINCT subcategory, category FROM order_lines
),
product_rows AS (
    SELECT DISTINCT o.product_id, s.subcategory, s.category
    FROM order_lines o
    LEFT JOIN sub_category s ON o.subcategory = s.subcategory
)
SELECT r.category, r.subcategory,
       count(*) AS fact_lines,
       CAST(sum(o.sales) AS DECIMAL(38,4)) AS sales
FROM order_lines o
JOIN product_rows r ON o.product_id = r.product_id
GROUP BY r.category, r.subcategory
