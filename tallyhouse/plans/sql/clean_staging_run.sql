WITH tables AS (
    SELECT unnest([
        'raw_customers', 'raw_sellers', 'raw_products', 'raw_orders', 'raw_order_items',
        'raw_payments', 'raw_reviews'
    ]) AS table_name
), report AS (
    SELECT table_name,
           count(row_no) AS rows_in,
           count(*) FILTER (row_no = chosen_row_no AND drop_reason IS NULL) AS rows_out,
           count(*) FILTER (row_no <> chosen_row_no) AS duplicates_removed,
           count(*) FILTER (row_no = chosen_row_no AND drop_reason IS NOT NULL) AS rows_dropped,
           coalesce(sum(missing_values) FILTER (row_no = chosen_row_no), 0)::BIGINT
               + (table_name = 'raw_products')::INTEGER
               * (SELECT count(*) FROM clean_products WHERE weight_g IS NULL) AS nulls_handled
    FROM tables LEFT JOIN cleaning_decisions USING (table_name)
    GROUP BY table_name
)
SELECT * FROM report
UNION ALL
SELECT 'total', sum(COLUMNS(* EXCLUDE (table_name)))::BIGINT FROM report
