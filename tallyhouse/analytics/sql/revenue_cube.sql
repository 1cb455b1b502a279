SELECT if(grouping(order_month) = 0, 'm', '-') || if(grouping(customer_state) = 0, 's', '-')
           || if(grouping(category) = 0, 'c', '-') AS grain,
       order_month, customer_state, category AS category_name_en,
       sum(revenue)::DECIMAL(18, 2) AS revenue, count(*) AS line_items,
       count(DISTINCT order_id) AS orders,
       avg(delivery_days) AS avg_delivery_days, avg(review_score) AS avg_review_score
FROM sold_lines
GROUP BY CUBE (order_month, customer_state, category)
HAVING count(*) > 0
