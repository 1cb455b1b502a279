WITH targets (sources, target_table, rows_in, rows_out) AS (
    SELECT ['-'], 'dim_date', 0, DATE '2021-01-01' - DATE '2016-01-01'
    UNION ALL
    SELECT ['raw_geolocation'], 'dim_geography', count(*),
           count(DISTINCT as_text(geolocation_zip_code_prefix))
    FROM raw_geolocation
    UNION ALL
    SELECT ['clean_products'], 'dim_product', count(*), count(product_id) FROM clean_products
    UNION ALL
    SELECT ['clean_sellers'], 'dim_seller', count(*), count(seller_id) FROM clean_sellers
    UNION ALL
    SELECT ['clean_customers'], 'dim_customer', count(*), count(customer_id) FROM clean_customers
    UNION ALL
    SELECT ['clean_orders', 'clean_order_items', 'clean_payments', 'clean_reviews'], 'fact_orders',
           (SELECT count(*) FROM clean_orders) + (SELECT count(*) FROM clean_order_items)
               + (SELECT count(*) FROM clean_payments) + (SELECT count(*) FROM clean_reviews),
           (SELECT count(*) FROM load_fact_orders)
)
SELECT unnest(sources) AS source_table, target_table, rows_in, rows_out, 'load' AS stage
FROM targets
