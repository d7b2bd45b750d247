-- Customer codes under more than one segment, with the segments sorted by code point.
SELECT customer_id,
       count(DISTINCT segment) AS n_segments,
       array_agg(DISTINCT segment ORDER BY segment) AS segments
FROM order_lines
WHERE segment IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT segment) > 1
