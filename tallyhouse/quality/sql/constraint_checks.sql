WITH keys (table_name, column_name) AS (
    VALUES ('raw_orders', 'order_id'), ('raw_customers', 'customer_id'),
           ('raw_products', 'product_id'), ('raw_sellers', 'seller_id'),
           ('raw_category_names', 'product_category_name')
), rules (table_name, column_name, rule) AS (
    SELECT *, unnest(['not_null', 'unique']) FROM keys
    UNION ALL SELECT 'raw_orders', 'customer_id', 'foreign_key'
    UNION ALL SELECT 'raw_order_items', unnest(['order_id', 'product_id', 'seller_id']), 'foreign_key'
    UNION ALL SELECT unnest(['raw_payments', 'raw_reviews']), 'order_id', 'foreign_key'
    UNION ALL SELECT 'raw_orders', 'order_purchase_timestamp', 'in_calendar'
    UNION ALL SELECT 'raw_orders', 'order_delivered_customer_date', 'in_calendar'
    UNION ALL SELECT 'load_log', 'status', 'in_set'
), key_values AS (
    SELECT column_name, value FROM export_cells JOIN keys USING (table_name, column_name)
), offences (table_name, column_name, rule) AS (
    SELECT table_name, column_name, 'not_null' FROM export_cells WHERE value IS NULL
    UNION ALL
    SELECT table_name, column_name, 'unique' FROM export_cells
    GROUP BY table_name, column_name, value HAVING count(value) > 1
    UNION ALL
    SELECT table_name, column_name, 'foreign_key'
    FROM export_cells ANTI JOIN key_values USING (column_name, value) WHERE value IS NOT NULL
    UNION ALL
    SELECT table_name, column_name, 'in_calendar' FROM export_cells
    WHERE table_name = 'raw_orders' AND year(as_time(value)) NOT BETWEEN 2016 AND 2020
    UNION ALL
    SELECT 'load_log', 'status', 'in_set' FROM load_log WHERE status NOT IN ('success', 'failed')
)
SELECT r.table_name, r.rule, r.column_name, count(o.rule) AS violations, violations = 0 AS passed
FROM rules r LEFT JOIN offences o USING (table_name, column_name, rule)
GROUP BY r.table_name, r.rule, r.column_name
