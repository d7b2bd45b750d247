-- Every distinct staging line once.
SELECT DISTINCT * FROM order_lines
