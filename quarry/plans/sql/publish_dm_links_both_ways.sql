-- Dimension-layer fact and place links by code: every order row of a code, that is, each distinct
-- pair of dates, with the code's distinct fact tuples, countries, cities and known postal codes.
WITH order_rows AS (
    SELECT DISTINCT order_id, order_date, ship_date FROM order_lines
),
members AS (
    SELECT 'link_orders_products' AS table_name, order_id, product_id AS member
    FROM (SELECT DISTINCT order_id, product_id, sales, quantity, discount, profit FROM order_lines)
    UNION ALL
    SELECT DISTINCT 'link_order_country', order_id, country FROM order_lines
    UNION ALL
    SELECT DISTINCT 'link_order_city', order_id, city FROM order_lines
    UNION ALL
    SELECT DISTINCT 'link_order_postal_cd', order_id, postal_code FROM order_lines WHERE postal_code IS NOT NULL
)
SELECT m.table_name, r.order_id AS order_cd, r.order_date, r.ship_date, m.member
FROM members m
JOIN order_rows r ON m.order_id = r.order_id
