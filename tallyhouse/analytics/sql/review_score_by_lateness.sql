SELECT if(is_late, 'late', 'on_time') AS delivery_outcome,
       (round(100 * sum(review_score) / count(*)) / 100)::DECIMAL(18, 2) AS avg_review_score,
       count(*) AS orders
FROM load_fact_orders
WHERE is_late IS NOT NULL AND review_score IS NOT NULL
GROUP BY ALL
ORDER BY 1
