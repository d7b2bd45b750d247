-- Product codes under more than one (category, subcategory) pair, with their line count.
WITH pairs AS (
    SELECT product_id, category, subcategory, count(*) AS n
    FROM order_lines
    GROUP BY product_id, category, subcategory
)
SELECT product_id, count(*) AS n_pairs, CAST(sum(n) AS BIGINT) AS lines
FROM pairs
GROUP BY product_id
HAVING count(*) > 1
