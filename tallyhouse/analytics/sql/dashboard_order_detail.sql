SELECT order_id, order_date, customer_state, category AS category_name_en, revenue,
       delivery_days, is_late, review_score
FROM sold_lines
WHERE order_date BETWEEN '2018-07-01' AND '2019-06-30'
  AND customer_state IN ('AV', 'BQ', 'CX')
  AND category IN ('camping_gear', 'board_games', 'kitchen_knives')
ORDER BY order_date DESC
