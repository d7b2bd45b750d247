-- Returned order codes that no staging line carries, with how often they are listed.
SELECT r.order_id, count(*) AS n
FROM order_returns r
WHERE r.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.order_id = r.order_id)
GROUP BY r.order_id
