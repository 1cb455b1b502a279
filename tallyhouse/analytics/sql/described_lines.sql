-- The fact's lines with everything that reports look up.
SELECT f.*, (price + freight_value)::DECIMAL(18, 2) AS revenue,
       strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS order_date,
       date_trunc('month', order_date)::DATE AS order_month,
       year(order_date) BETWEEN 2016 AND 2020 AS in_calendar,
       coalesce(order_status NOT IN ('canceled', 'unavailable'), false) AS is_sale,
       c.* EXCLUDE (customer_id), s.* EXCLUDE (seller_id), p.category_name_en AS category
FROM load_fact_orders f
LEFT JOIN clean_customers c ON c.customer_id = f.customer_id
LEFT JOIN clean_sellers s ON s.seller_id = f.seller_id
LEFT JOIN clean_products p ON p.product_id = f.product_id
