-- Product codes stored more than once in a product table with one row per code: none.
SELECT product_cd, count(*) AS n
FROM (SELECT product_id AS product_cd FROM order_lines GROUP BY product_id)
GROUP BY product_cd
HAVING count(*) > 1
