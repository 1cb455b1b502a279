WITH options (filter_name, option_value) AS (
    SELECT 'min_date', min(order_date)::VARCHAR FROM sold_lines
    UNION SELECT 'max_date', max(order_date)::VARCHAR FROM sold_lines
    UNION SELECT 'state', customer_state FROM sold_lines
    UNION SELECT 'category', category FROM sold_lines
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INTEGER AS sort_no
FROM options
WHERE option_value IS NOT NULL
