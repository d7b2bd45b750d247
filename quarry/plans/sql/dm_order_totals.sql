-- Dimension-layer fact per order code: each distinct (product, measures) tuple of the code
-- once per order row of the code, that is, per distinct (order date, ship date) pair.
WITH order_rows AS (
    SELECT order_id, count(*) AS k
    FROM (SELECT DISTINCT order_id, order_date, ship_date FROM order_lines)
    GROUP BY order_id
),
tuples AS (
    SELECT DISTINCT order_id, product_id, sales, quantity, discount, profit FROM order_lines
)
SELECT t.order_id AS order_cd,
       CAST(count(*) * any_value(r.k) AS BIGINT) AS fact_rows,
       CAST(sum(t.sales) * any_value(r.k) AS DECIMAL(38,4)) AS sales
FROM tuples t
JOIN order_rows r ON t.order_id = r.order_id
GROUP BY t.order_id
