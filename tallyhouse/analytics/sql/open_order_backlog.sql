WITH open_days AS (
    SELECT coalesce(c.customer_state, 'UNKNOWN') AS customer_state,
           order_estimated_delivery_date::DATE AS estimate,
           unnest(range(
               greatest(order_purchase_timestamp::DATE, DATE '2018-01-01'),
               least(order_delivered_customer_date::DATE, DATE '2020-01-01'),
               INTERVAL 1 DAY
           ))::DATE AS snapshot_date
    FROM clean_orders o LEFT JOIN clean_customers c USING (customer_id)
    WHERE order_id IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
)
SELECT snapshot_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (snapshot_date > estimate) AS overdue_orders
FROM open_days
GROUP BY ALL
