-- Subcategory names found under more than one category, with the categories sorted.
SELECT subcategory,
       count(DISTINCT category) AS n_categories,
       array_agg(DISTINCT category ORDER BY category) AS categories
FROM order_lines
WHERE category IS NOT NULL
GROUP BY subcategory
HAVING count(DISTINCT category) > 1
