SELECT table_name, row_no, order_id, event_time,
       greatest(TIMESTAMP '1970-01-01', max(event_time) OVER earlier_days) AS watermark,
       if(event_time IS NULL, 'no_time', 'behind_watermark') AS reason
FROM timed_rows
WINDOW earlier_days AS (
    PARTITION BY table_name ORDER BY landed_at::DATE
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY event_time IS NULL OR event_time <= watermark
