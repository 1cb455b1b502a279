-- The rows of the two tables that are extracted by watermark.
SELECT 'raw_orders' AS table_name, row_no, as_text(r.order_id) AS order_id, landed_at,
       as_time(order_purchase_timestamp) AS event_time
FROM raw_orders r
UNION ALL
SELECT 'raw_reviews', row_no, as_text(order_id), landed_at, as_time(review_creation_date)
FROM raw_reviews
