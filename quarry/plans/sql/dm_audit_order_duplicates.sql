-- Order codes with more than one distinct (order date, ship date) pair, nulls as values.
SELECT order_id AS order_cd, count(*) AS n
FROM (SELECT DISTINCT order_id, order_date, ship_date FROM order_lines)
GROUP BY order_id
HAVING count(*) > 1
