WITH handovers AS (
    SELECT f.seller_id, f.is_late,
           epoch(o.order_delivered_carrier_date) - epoch(as_time(i.shipping_limit_date)) AS overdue,
           (o.order_delivered_customer_date - to_seconds(overdue))::DATE
               <= o.order_estimated_delivery_date::DATE AS on_time_without_delay
    FROM load_fact_orders f
    JOIN clean_order_items i USING (order_id, order_item_id)
    JOIN clean_orders o USING (order_id)
)
SELECT seller_id, count(*) AS line_items,
       count(*) FILTER (overdue > 0) AS late_handovers,
       avg(overdue) FILTER (overdue > 0) / 86400 AS avg_days_overdue,
       count(*) FILTER (is_late) AS late_deliveries,
       count(*) FILTER (is_late AND on_time_without_delay) AS late_through_seller
FROM handovers
WHERE seller_id IS NOT NULL AND overdue IS NOT NULL
GROUP BY seller_id
