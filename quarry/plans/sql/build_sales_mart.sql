-- Daily sales of current lines by region, segment and product group, with the sales of returned orders.
WITH lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT order_date, region, segment, category, subcategory, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS quantity, sum(sales) AS sales,
       sum(profit) AS profit,
       coalesce(sum(sales) FILTER (WHERE order_id IN (SELECT order_id FROM order_returns)), 0) AS returned_sales
FROM lines
GROUP BY ALL
