WITH customers AS (
    SELECT customer_id, (DATE '2020-01-01' - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS orders, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM sold_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
