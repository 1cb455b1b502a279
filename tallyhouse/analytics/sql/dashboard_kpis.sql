SELECT coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       avg(delivery_days) AS avg_delivery_days, avg(review_score) AS avg_review_score
FROM sold_lines
WHERE order_date BETWEEN '2018-07-01' AND '2019-06-30' AND customer_state IN ('AV', 'BQ', 'CX')
