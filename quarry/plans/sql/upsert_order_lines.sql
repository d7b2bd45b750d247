-- One row per row id: the delivery with the greatest landing time.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn
    FROM order_lines
)
WHERE rn = 1
