-- Values of one column that share a normal form (NFC, lower case, white space runs as one
-- space, trimmed) but differ exactly, with the lines holding any of them.
WITH stacked AS (
    SELECT 'ship_mode' AS column_name, ship_mode AS value FROM order_lines
    UNION ALL
    SELECT 'customer_name' AS column_name, customer_name AS value FROM order_lines
    UNION ALL
    SELECT 'segment' AS column_name, segment AS value FROM order_lines
    UNION ALL
    SELECT 'country' AS column_name, country AS value FROM order_lines
    UNION ALL
    SELECT 'city' AS column_name, city AS value FROM order_lines
    UNION ALL
    SELECT 'state' AS column_name, state AS value FROM order_lines
    UNION ALL
    SELECT 'region' AS column_name, region AS value FROM order_lines
    UNION ALL
    SELECT 'category' AS column_name, category AS value FROM order_lines
    UNION ALL
    SELECT 'subcategory' AS column_name, subcategory AS value FROM order_lines
    UNION ALL
    SELECT 'product_name' AS column_name, product_name AS value FROM order_lines
),
dictionary AS (
    SELECT column_name, value, count(*) AS lines
    FROM stacked
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)
SELECT column_name,
       trim(regexp_replace(lower(nfc_normalize(value)), '\s+', ' ', 'g')) AS normal_form,
       count(*) AS n_variants,
       CAST(sum(lines) AS BIGINT) AS lines
FROM dictionary
GROUP BY 1, 2
HAVING count(*) > 1
