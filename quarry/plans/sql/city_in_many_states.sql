-- City names used with more than one (country, state) pair.
WITH places AS (SELECT DISTINCT city, country, state FROM order_lines)
SELECT city, count(*) AS n_places
FROM places
GROUP BY city
HAVING count(*) > 1
