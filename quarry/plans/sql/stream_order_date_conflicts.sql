-- Orders whose lines hold more than one pair of dates, with the time at which the second pair had landed.
WITH pairs AS (
    SELECT order_id, order_date, ship_date, min(loaded_at) AS landed FROM order_lines GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed) AS place FROM pairs
)
SELECT order_id AS order_cd, count(*) AS n, max(landed) FILTER (WHERE place = 2) AS conflict_at
FROM numbered
GROUP BY order_id
HAVING count(*) > 1
