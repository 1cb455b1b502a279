WITH timed AS (
    SELECT * FROM timed_rows WHERE event_time > '1970-01-01'
), orders AS (
    SELECT order_id, min(landed_at) AS landed_at
    FROM timed WHERE table_name = 'raw_orders' GROUP BY order_id
)
SELECT table_name, row_no, order_id FROM timed WHERE landed_at >= '2019-10-01'
UNION ALL
SELECT table_name, row_no, order_id
FROM child_rows c JOIN orders o USING (order_id)
WHERE greatest(c.landed_at, o.landed_at) >= '2019-10-01'
