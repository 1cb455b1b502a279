WITH products AS (
    SELECT product_id, category, count(*) AS line_items, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM sold_lines WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS overall_rank,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS category_rank,
       sum(revenue) OVER (ORDER BY revenue DESC, product_id)::DOUBLE
           / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM products
