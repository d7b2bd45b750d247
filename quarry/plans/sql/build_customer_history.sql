-- Versions of each customer's segment: longest runs of current lines with one segment, by order date and row id.
WITH lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
),
marked AS (
    SELECT *, coalesce(segment <> lag(segment) OVER customer_lines, true) AS starts
    FROM lines
    WHERE order_date IS NOT NULL
    WINDOW customer_lines AS (PARTITION BY customer_id ORDER BY order_date, row_id)
),
numbered AS (
    SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY order_date, row_id) AS BIGINT) AS version FROM marked
),
versions AS (
    SELECT customer_id, version, any_value(segment) AS segment, arg_max(customer_name, (order_date, row_id)) AS customer_name,
           min(order_date) AS valid_from, count(*) AS lines
    FROM numbered
    GROUP BY customer_id, version
)
SELECT customer_id, version, segment, customer_name, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, lines
FROM versions
