-- Dimension-layer fact by code: the distinct (product, measures) tuples of each order code,
-- under every distinct pair of dates of that code.
SELECT o.order_id AS order_cd, o.order_date, o.ship_date, t.product_id AS product_cd, t.sales, t.quantity, t.discount, t.profit
FROM (SELECT DISTINCT order_id, order_date, ship_date FROM order_lines) o
JOIN (SELECT DISTINCT order_id, product_id, sales, quantity, discount, profit FROM order_lines) t ON o.order_id = t.order_id
