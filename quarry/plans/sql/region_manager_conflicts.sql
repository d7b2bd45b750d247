-- Regions with more than one distinct responsible person, persons sorted.
SELECT region,
       count(DISTINCT person) AS n_persons,
       array_agg(DISTINCT person ORDER BY person) AS persons
FROM region_managers
WHERE person IS NOT NULL
GROUP BY region
HAVING count(DISTINCT person) > 1
