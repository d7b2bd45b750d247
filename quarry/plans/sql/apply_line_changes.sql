-- Current lines after all deliveries: the last change of a row id decides, else its last landed line.
WITH landed AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn FROM order_lines
),
changed AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY delivery_id DESC, line_no DESC) AS rn FROM order_line_changes
)
SELECT * EXCLUDE (rn) FROM landed WHERE rn = 1 AND row_id NOT IN (SELECT row_id FROM order_line_changes)
UNION ALL
SELECT * EXCLUDE (rn, delivery_id, line_no, change) FROM changed WHERE rn = 1 AND change <> 'delete'
