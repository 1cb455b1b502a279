SELECT row_number() OVER (ORDER BY avg(delivery_days) DESC, customer_state)::INTEGER AS rank_no,
       customer_state, avg(delivery_days) AS avg_delivery_days
FROM sold_lines
WHERE year(order_date) = 2019 AND customer_state IS NOT NULL AND delivery_days IS NOT NULL
GROUP BY customer_state
QUALIFY rank_no <= 15
