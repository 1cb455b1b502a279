SELECT row_number() OVER (ORDER BY sum(l.revenue) DESC, category)::INTEGER AS rank_no,
       category AS category_name_en, sum(l.revenue)::DECIMAL(18, 2) AS revenue
FROM sold_lines l
WHERE year(order_date) = 2019 AND customer_state IN ('AV', 'BQ', 'CX') AND category IS NOT NULL
GROUP BY category
QUALIFY rank_no <= 10
