WITH states AS (
    SELECT customer_state, 100 * count(*) FILTER (is_late) / count(*) AS pct_late
    FROM sold_lines
    WHERE year(order_date) = 2019 AND customer_state IS NOT NULL AND is_late IS NOT NULL
    GROUP BY customer_state
)
SELECT row_number() OVER (ORDER BY pct_late DESC, customer_state)::INTEGER AS rank_no, *
FROM states
QUALIFY rank_no <= 15
