-- One row per order code with its sorted distinct order dates, ship dates, postal codes,
-- and the name of each employee row found through its regions' managers (name only).
WITH employees AS (
    SELECT DISTINCT p.person, p.region
    FROM (SELECT DISTINCT region FROM order_lines) r
    JOIN region_managers p ON p.region = r.region
),
order_employees AS (
    SELECT DISTINCT o.order_id, e.person, e.region
    FROM order_lines o
    JOIN region_managers p ON p.region = o.region
    JOIN employees e ON e.person = p.person
),
named AS (
    SELECT order_id, list_sort(list(person)) AS employees
    FROM order_employees
    GROUP BY order_id
),
valued AS (
    SELECT order_id,
           list_sort(list(DISTINCT order_date) FILTER (WHERE order_date IS NOT NULL)) AS order_dates,
           list_sort(list(DISTINCT ship_date) FILTER (WHERE ship_date IS NOT NULL)) AS ship_dates,
           list_sort(list(DISTINCT postal_code) FILTER (WHERE postal_code IS NOT NULL)) AS postal_codes
    FROM order_lines
    GROUP BY order_id
)
SELECT v.order_id AS order_num,
       coalesce(v.order_dates, CAST([] AS DATE[])) AS order_dates,
       coalesce(v.ship_dates, CAST([] AS DATE[])) AS ship_dates,
       coalesce(v.postal_codes, CAST([] AS VARCHAR[])) AS postal_codes,
       coalesce(n.employees, CAST([] AS VARCHAR[])) AS employees
FROM valued v
LEFT JOIN named n ON v.order_id = n.order_id
