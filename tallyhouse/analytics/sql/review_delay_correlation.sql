WITH reviewed AS (
    SELECT DISTINCT order_id, category, review_score AS score,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM described_lines JOIN clean_orders USING (order_id)
    WHERE product_id IS NOT NULL AND is_late IS NOT NULL AND review_score IS NOT NULL
)
SELECT category, count(*) AS orders, avg(delay) AS avg_delay_days, avg(score) AS avg_review_score,
       if(count(DISTINCT delay) > 1 AND count(DISTINCT score) > 1, corr(score, delay), NULL)
           AS correlation,
       if(count(DISTINCT delay) > 1, regr_slope(score, delay), NULL) AS slope
FROM reviewed
GROUP BY category
