-- Every text value of the nine exports, with missing values as null.
WITH records AS (
    SELECT 'raw_orders' AS table_name, to_json(t) AS record FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'raw_payments', to_json(t) FROM raw_payments t
    UNION ALL SELECT 'raw_reviews', to_json(t) FROM raw_reviews t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_geolocation', to_json(t) FROM raw_geolocation t
    UNION ALL SELECT 'raw_category_names', to_json(t) FROM raw_category_names t
), cells AS (
    SELECT table_name, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS cell FROM records
)
SELECT table_name, cell.key AS column_name, as_text(cell.value) AS value
FROM cells
WHERE cell.key NOT IN ('row_no', 'landed_at')
