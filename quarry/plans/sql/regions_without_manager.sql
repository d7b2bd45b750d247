-- Staging regions that no region manager row names, with their line count.
SELECT o.region, count(*) AS lines
FROM order_lines o
WHERE o.region IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM region_managers m WHERE m.region = o.region)
GROUP BY o.region
