WITH seller_orders AS (
    SELECT seller_id, seller_state, order_id, order_status, is_late, review_score, delivery_days,
           sum(if(is_sale AND in_calendar, revenue, 0)) AS sold
    FROM described_lines
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, seller_state, sum(sold)::DECIMAL(18, 2) AS revenue, count(*) AS orders,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       avg(is_late::INTEGER) AS late_share, avg(review_score) AS avg_review_score,
       median(delivery_days)::DOUBLE AS median_delivery_days,
       row_number() OVER (PARTITION BY seller_state ORDER BY sum(sold) DESC, seller_id)
           AS state_rank
FROM seller_orders
GROUP BY seller_id, seller_state
