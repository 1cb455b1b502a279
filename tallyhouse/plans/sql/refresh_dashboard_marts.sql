SELECT 'monthly_revenue' AS mart, strftime(order_date, '%Y-%m') AS label,
       sum(revenue)::DOUBLE AS value
FROM sold_lines GROUP BY ALL
UNION ALL (
    SELECT 'top_categories', category, sum(revenue)::DOUBLE
    FROM sold_lines WHERE category IS NOT NULL
    GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10
) UNION ALL (
    SELECT 'slow_states', customer_state, avg(delivery_days)
    FROM sold_lines WHERE customer_state IS NOT NULL AND delivery_days IS NOT NULL
    GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 15
) UNION ALL (
    SELECT 'late_states', customer_state, 100 * count(*) FILTER (is_late) / count(*)
    FROM sold_lines WHERE customer_state IS NOT NULL AND is_late IS NOT NULL
    GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 15
)
