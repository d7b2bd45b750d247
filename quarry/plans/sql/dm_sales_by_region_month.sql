-- Fact rows and sales by region and order month: each order row of a code carries the
-- code's distinct fact tuples, and links to every region on the code's lines.
WITH order_rows AS (
    SELECT DISTINCT order_id, order_date, ship_date FROM order_lines
),
tuples AS (
    SELECT order_id, count(*) AS n, sum(sales) AS s
    FROM (SELECT DISTINCT order_id, product_id, sales, quantity, discount, profit FROM order_lines)
    GROUP BY order_id
),
regions AS (
    SELECT DISTINCT order_id, region FROM order_lines
)
SELECT g.region,
       CAST(date_trunc('month', r.order_date) AS DATE) AS order_month,
       CAST(sum(t.n) AS BIGINT) AS fact_rows,
       CAST(sum(t.s) AS DECIMAL(38,4)) AS sales
FROM order_rows r
JOIN tuples t ON r.order_id = t.order_id
JOIN regions g ON r.order_id = g.order_id
GROUP BY 1, 2
