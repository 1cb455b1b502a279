-- The rows of the two tables that are extracted along with their order.
SELECT 'raw_order_items' AS table_name, row_no, as_text(r.order_id) AS order_id, landed_at
FROM raw_order_items r
UNION ALL
SELECT 'raw_payments', row_no, as_text(order_id), landed_at FROM raw_payments
