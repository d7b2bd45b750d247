-- Customer codes typed with more than one exact name spelling, with their line count.
SELECT customer_id,
       count(DISTINCT customer_name) AS n_names,
       count(*) AS lines
FROM order_lines
GROUP BY customer_id
HAVING count(DISTINCT customer_name) > 1
