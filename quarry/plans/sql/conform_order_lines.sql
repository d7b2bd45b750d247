-- Current lines with one name and category pair per product, one name per customer and one spelling per dictionary value.
WITH lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
),
names AS (SELECT product_id, max(product_name) AS product_name FROM lines GROUP BY product_id),
groups AS (
    SELECT product_id, category, subcategory FROM lines GROUP BY product_id, category, subcategory
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category DESC, subcategory DESC) = 1
),
customers AS (
    SELECT customer_id, customer_name FROM lines GROUP BY customer_id, customer_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, customer_name DESC) = 1
),
spelled AS (
    SELECT name, value, count(*) AS n, trim(regexp_replace(lower(nfc_normalize(value)), '\s+', ' ', 'g')) AS form
    FROM (UNPIVOT (SELECT ship_mode, country, state, city, region FROM lines)
          ON ship_mode, country, state, city, region INTO NAME name VALUE value)
    GROUP BY name, value
),
chosen AS (
    SELECT name, value, first_value(value) OVER (PARTITION BY name, form ORDER BY n DESC, value DESC) AS best FROM spelled
)
SELECT l.* REPLACE (
    n.product_name AS product_name, g.category AS category, g.subcategory AS subcategory, c.customer_name AS customer_name,
    m.best AS ship_mode, co.best AS country, st.best AS state, ci.best AS city, r.best AS region
)
FROM lines l
LEFT JOIN names n USING (product_id)
LEFT JOIN groups g USING (product_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN chosen m ON m.name = 'ship_mode' AND m.value = l.ship_mode
LEFT JOIN chosen co ON co.name = 'country' AND co.value = l.country
LEFT JOIN chosen st ON st.name = 'state' AND st.value = l.state
LEFT JOIN chosen ci ON ci.name = 'city' AND ci.value = l.city
LEFT JOIN chosen r ON r.name = 'region' AND r.value = l.region
