-- Totals per order date and region over the lines that are current after all deliveries.
WITH versions AS (
    SELECT row_id, order_date, region, quantity, sales, profit, false AS deleted, NULL AS delivery_id, NULL AS line_no, loaded_at
    FROM order_lines
    UNION ALL
    SELECT row_id, order_date, region, quantity, sales, profit, change = 'delete', delivery_id, line_no, loaded_at
    FROM order_line_changes
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY row_id ORDER BY delivery_id DESC NULLS LAST, line_no DESC NULLS LAST, loaded_at DESC
    ) AS rn
    FROM versions
)
SELECT order_date, region, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
FROM ranked
WHERE rn = 1 AND NOT deleted
GROUP BY order_date, region
