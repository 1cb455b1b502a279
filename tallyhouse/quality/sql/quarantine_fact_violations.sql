SELECT order_id, order_item_id, (price + freight_value)::DECIMAL(18, 2) AS revenue,
       concat_ws(
           ',',
           CASE WHEN delivery_days < 0 THEN 'negative_delivery_days' END,
           CASE WHEN payment_value < 0 THEN 'negative_payment' END,
           CASE WHEN customer_id IS NULL THEN 'no_customer' END,
           CASE WHEN least(order_date_key, delivery_date_key) < 20160101
                  OR greatest(order_date_key, delivery_date_key) > 20201231
                THEN 'outside_calendar' END
       ) AS reasons
FROM load_fact_orders
WHERE reasons <> ''
