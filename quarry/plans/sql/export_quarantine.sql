-- Export rows that break a landing rule, with the sorted names of the failed columns.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(row_id), '-?[0-9]+') THEN TRY_CAST(trim(row_id) AS BIGINT) END AS t_row_id,
        CASE WHEN order_id <> '' THEN order_id END AS t_order_id,
        CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date) AS DATE)
         WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
              split_part(trim(order_date), '/', 3) || '-' || lpad(split_part(trim(order_date), '/', 1), 2, '0') || '-' || lpad(split_part(trim(order_date), '/', 2), 2, '0') AS DATE) END AS t_order_date,
        CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ship_date) AS DATE)
         WHEN regexp_full_match(trim(ship_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
              split_part(trim(ship_date), '/', 3) || '-' || lpad(split_part(trim(ship_date), '/', 1), 2, '0') || '-' || lpad(split_part(trim(ship_date), '/', 2), 2, '0') AS DATE) END AS t_ship_date,
        CASE WHEN ship_mode <> '' THEN ship_mode END AS t_ship_mode,
        CASE WHEN customer_id <> '' THEN customer_id END AS t_customer_id,
        CASE WHEN customer_name <> '' THEN customer_name END AS t_customer_name,
        CASE WHEN segment <> '' THEN segment END AS t_segment,
        CASE WHEN country <> '' THEN country END AS t_country,
        CASE WHEN city <> '' THEN city END AS t_city,
        CASE WHEN state <> '' THEN state END AS t_state,
        CASE WHEN postal_code <> '' THEN postal_code END AS t_postal_code,
        CASE WHEN region <> '' THEN region END AS t_region,
        CASE WHEN product_id <> '' THEN product_id END AS t_product_id,
        CASE WHEN category <> '' THEN category END AS t_category,
        CASE WHEN subcategory <> '' THEN subcategory END AS t_subcategory,
        CASE WHEN product_name <> '' THEN product_name END AS t_product_name,
        CASE WHEN regexp_full_match(trim(sales), '-?[0-9]+([.][0-9]{1,4})?') THEN TRY_CAST(trim(sales) AS DECIMAL(18,4)) END AS t_sales,
        CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS t_quantity,
        CASE WHEN regexp_full_match(trim(discount), '-?[0-9]+([.][0-9]{1,4})?') THEN TRY_CAST(trim(discount) AS DECIMAL(18,4)) END AS t_discount,
        CASE WHEN regexp_full_match(trim(profit), '-?[0-9]+([.][0-9]{1,4})?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS t_profit
    FROM order_lines_export
),
judged AS (
    SELECT *,
        list_sort(list_filter([
            CASE WHEN (row_id IS NULL OR row_id = '') OR (NOT (row_id IS NULL OR row_id = '') AND t_row_id IS NULL) THEN 'row_id' END,
            CASE WHEN (order_id IS NULL OR order_id = '') OR (NOT (order_id IS NULL OR order_id = '') AND t_order_id IS NULL) OR (NOT (order_id IS NULL OR order_id = '') AND length(rtrim(order_id)) > 64) THEN 'order_id' END,
            CASE WHEN (order_date IS NULL OR order_date = '') OR (NOT (order_date IS NULL OR order_date = '') AND t_order_date IS NULL) THEN 'order_date' END,
            CASE WHEN (NOT (ship_date IS NULL OR ship_date = '') AND t_ship_date IS NULL) THEN 'ship_date' END,
            CASE WHEN (ship_mode IS NULL OR ship_mode = '') OR (NOT (ship_mode IS NULL OR ship_mode = '') AND t_ship_mode IS NULL) OR (NOT (ship_mode IS NULL OR ship_mode = '') AND length(rtrim(ship_mode)) > 64) THEN 'ship_mode' END,
            CASE WHEN (customer_id IS NULL OR customer_id = '') OR (NOT (customer_id IS NULL OR customer_id = '') AND t_customer_id IS NULL) OR (NOT (customer_id IS NULL OR customer_id = '') AND length(rtrim(customer_id)) > 16) THEN 'customer_id' END,
            CASE WHEN (customer_name IS NULL OR customer_name = '') OR (NOT (customer_name IS NULL OR customer_name = '') AND t_customer_name IS NULL) OR (NOT (customer_name IS NULL OR customer_name = '') AND length(rtrim(customer_name)) > 64) THEN 'customer_name' END,
            CASE WHEN (segment IS NULL OR segment = '') OR (NOT (segment IS NULL OR segment = '') AND t_segment IS NULL) OR (NOT (segment IS NULL OR segment = '') AND length(rtrim(segment)) > 32) THEN 'segment' END,
            CASE WHEN (country IS NULL OR country = '') OR (NOT (country IS NULL OR country = '') AND t_country IS NULL) OR (NOT (country IS NULL OR country = '') AND length(rtrim(country)) > 32) THEN 'country' END,
            CASE WHEN (city IS NULL OR city = '') OR (NOT (city IS NULL OR city = '') AND t_city IS NULL) OR (NOT (city IS NULL OR city = '') AND length(rtrim(city)) > 32) THEN 'city' END,
            CASE WHEN (state IS NULL OR state = '') OR (NOT (state IS NULL OR state = '') AND t_state IS NULL) OR (NOT (state IS NULL OR state = '') AND length(rtrim(state)) > 32) THEN 'state' END,
            CASE WHEN (NOT (postal_code IS NULL OR postal_code = '') AND t_postal_code IS NULL) OR (NOT (postal_code IS NULL OR postal_code = '') AND length(rtrim(postal_code)) > 64) THEN 'postal_code' END,
            CASE WHEN (region IS NULL OR region = '') OR (NOT (region IS NULL OR region = '') AND t_region IS NULL) OR (NOT (region IS NULL OR region = '') AND length(rtrim(region)) > 32) THEN 'region' END,
            CASE WHEN (product_id IS NULL OR product_id = '') OR (NOT (product_id IS NULL OR product_id = '') AND t_product_id IS NULL) OR (NOT (product_id IS NULL OR product_id = '') AND length(rtrim(product_id)) > 32) THEN 'product_id' END,
            CASE WHEN (category IS NULL OR category = '') OR (NOT (category IS NULL OR category = '') AND t_category IS NULL) OR (NOT (category IS NULL OR category = '') AND length(rtrim(category)) > 64) THEN 'category' END,
            CASE WHEN (subcategory IS NULL OR subcategory = '') OR (NOT (subcategory IS NULL OR subcategory = '') AND t_subcategory IS NULL) OR (NOT (subcategory IS NULL OR subcategory = '') AND length(rtrim(subcategory)) > 64) THEN 'subcategory' END,
            CASE WHEN (product_name IS NULL OR product_name = '') OR (NOT (product_name IS NULL OR product_name = '') AND t_product_name IS NULL) OR (NOT (product_name IS NULL OR product_name = '') AND length(rtrim(product_name)) > 256) THEN 'product_name' END,
            CASE WHEN (sales IS NULL OR sales = '') OR (NOT (sales IS NULL OR sales = '') AND t_sales IS NULL) THEN 'sales' END,
            CASE WHEN (quantity IS NULL OR quantity = '') OR (NOT (quantity IS NULL OR quantity = '') AND t_quantity IS NULL) THEN 'quantity' END,
            CASE WHEN (discount IS NULL OR discount = '') OR (NOT (discount IS NULL OR discount = '') AND t_discount IS NULL) OR (t_discount IS NOT NULL AND abs(round(t_discount, 2)) >= 10) THEN 'discount' END,
            CASE WHEN (profit IS NULL OR profit = '') OR (NOT (profit IS NULL OR profit = '') AND t_profit IS NULL) THEN 'profit' END
        ], lambda x: x IS NOT NULL)) AS failed
    FROM typed
)
SELECT source_file, line_no, failed
FROM judged
WHERE len(failed) > 0
