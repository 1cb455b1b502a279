WITH latest AS (
    SELECT DISTINCT ON (order_id) order_id, order_status,
           strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS order_date_key,
           strftime(order_delivered_customer_date, '%Y%m%d')::INTEGER AS delivery_date_key,
           (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER
               AS delivery_days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM typed_orders
    WHERE order_purchase_timestamp IS NOT NULL
    ORDER BY row_no DESC
)
SELECT f.order_id, f.order_item_id, l.* EXCLUDE (order_id), f.price, f.freight_value,
       (l.order_status, l.order_date_key, l.delivery_date_key, l.delivery_days, l.is_late)
           IS DISTINCT FROM
       (f.order_status, f.order_date_key, f.delivery_date_key, f.delivery_days, f.is_late) AS changed,
       l.order_date_key // 100 <> f.order_date_key // 100 AS moved_month
FROM load_fact_orders f JOIN latest l ON l.order_id = f.order_id
