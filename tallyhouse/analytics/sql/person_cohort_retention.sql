WITH purchases AS (
    SELECT customer_unique_id AS person, revenue AS amount,
           min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month,
           date_diff('month', cohort_month, order_month) AS months_later,
           date_diff('month', cohort_month, max(order_month) OVER ()) AS last_offset
    FROM sold_lines
    WHERE customer_unique_id IS NOT NULL
), repeated AS (
    SELECT *, unnest(generate_series(0, last_offset))::INTEGER AS month_offset FROM purchases
)
SELECT cohort_month, month_offset,
       count(DISTINCT person) FILTER (months_later = month_offset) AS active_persons,
       count(DISTINCT person) AS cohort_persons,
       sum(if(months_later = month_offset, amount, 0))::DECIMAL(18, 2) AS revenue,
       sum(if(months_later <= month_offset, amount, 0))::DECIMAL(18, 2) AS cumulative_revenue
FROM repeated
GROUP BY ALL
