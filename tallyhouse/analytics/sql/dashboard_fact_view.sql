SELECT order_id, order_item_id, price, freight_value, payment_value, payment_type, installments,
       review_score, delivery_days, is_late, order_status, order_date,
       year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       monthname(order_date) AS month_name,
       customer_state, customer_city, category AS category_name_en
FROM sold_lines
