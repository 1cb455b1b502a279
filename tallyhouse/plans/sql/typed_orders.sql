SELECT row_no, landed_at,
       as_text(r.order_id) AS order_id,
       as_text(r.customer_id) AS customer_id,
       lower(as_trimmed(r.order_status)) AS order_status,
       as_time(r.order_purchase_timestamp) AS order_purchase_timestamp,
       as_time(r.order_approved_at) AS order_approved_at,
       as_time(r.order_delivered_carrier_date) AS order_delivered_carrier_date,
       as_time(r.order_delivered_customer_date) AS order_delivered_customer_date,
       as_time(r.order_estimated_delivery_date) AS order_estimated_delivery_date
FROM raw_orders r
