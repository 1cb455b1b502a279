WITH accepted AS (
    SELECT r.* FROM timed_rows r LEFT JOIN load_log_status s USING (table_name)
    WHERE event_time > coalesce(watermark, TIMESTAMP '1970-01-01')
)
SELECT table_name, row_no, order_id, max(event_time) OVER (PARTITION BY table_name) AS new_watermark
FROM accepted
UNION ALL
SELECT table_name, row_no, order_id, NULL
FROM child_rows
WHERE order_id IN (SELECT order_id FROM accepted WHERE table_name = 'raw_orders')
