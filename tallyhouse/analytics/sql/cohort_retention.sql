WITH purchases AS (
    SELECT customer_id, order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM described_lines
    WHERE customer_id IS NOT NULL AND in_calendar
), sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_customers
    FROM purchases
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS month_offset,
       count(DISTINCT customer_id) AS active_customers, cohort_customers,
       (round(1000 * active_customers / cohort_customers) / 10)::DECIMAL(18, 1) AS retention_pct
FROM sized
GROUP BY cohort_month, order_month, cohort_customers
ORDER BY 1, 2
