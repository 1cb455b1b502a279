SELECT row_number() OVER (ORDER BY sum(l.revenue) DESC, category)::INTEGER AS rank_no,
       category, sum(l.revenue)::DECIMAL(18, 2) AS revenue, count(*) AS line_items
FROM described_lines l
WHERE is_sale AND product_id IS NOT NULL
GROUP BY category
QUALIFY rank_no <= 10
