SELECT customer_state,
       (round(10 * sum(delivery_days) / count(*)) / 10)::DECIMAL(18, 1) AS avg_delivery_days,
       (round(1000 * count(*) FILTER (is_late) / nullif(count(is_late), 0)) / 10)::DECIMAL(18, 1)
           AS pct_late_deliveries,
       count(*) AS delivered_orders
FROM described_lines
WHERE customer_id IS NOT NULL AND delivery_days IS NOT NULL
GROUP BY customer_state
ORDER BY pct_late_deliveries DESC NULLS FIRST, customer_state
