-- The seeded order property names with their ids.
SELECT CAST(property_id AS BIGINT) AS property_id, property_name
FROM (VALUES (1, 'order_postal_code'),
             (2, 'order_return_flag'),
             (3, 'order_date'),
             (4, 'order_ship_date'),
             (5, 'order_employee')) AS v(property_id, property_name)
