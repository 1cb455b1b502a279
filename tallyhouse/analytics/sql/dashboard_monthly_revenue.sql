SELECT order_month, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM sold_lines
WHERE category IN ('camping_gear', 'board_games', 'kitchen_knives')
GROUP BY ALL
ORDER BY order_month
