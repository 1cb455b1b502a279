WITH first_orders AS (
    SELECT * FROM typed_orders
    WHERE landed_at < '2019-10-01' AND order_purchase_timestamp > '1970-01-01'
), second_orders AS (
    SELECT * FROM typed_orders
    WHERE order_purchase_timestamp
        > (SELECT coalesce(max(order_purchase_timestamp), '1970-01-01') FROM first_orders)
), children AS (
    SELECT *, EXISTS (FROM first_orders o WHERE o.order_id = c.order_id) AS in_first,
           EXISTS (FROM second_orders o WHERE o.order_id = c.order_id) AS in_second
    FROM child_rows c
)
SELECT table_name, row_no, order_id, NOT in_second AS recovered
FROM children
WHERE (in_first OR in_second) AND NOT (in_first AND landed_at < '2019-10-01')
