SELECT * EXCLUDE (row_no, landed_at)
FROM typed_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
    AND order_purchase_timestamp IS NOT NULL
