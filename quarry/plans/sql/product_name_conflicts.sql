-- Product codes typed with more than one exact name, with the least and greatest name.
SELECT product_id,
       count(DISTINCT product_name) AS n_names,
       min(product_name) AS least_name,
       max(product_name) AS greatest_name
FROM order_lines
WHERE product_name IS NOT NULL
GROUP BY product_id
HAVING count(DISTINCT product_name) > 1
