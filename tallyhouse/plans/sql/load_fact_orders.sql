SELECT i.order_id, i.order_item_id, c.customer_id, p.product_id, s.seller_id,
       strftime(o.order_purchase_timestamp, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(o.order_delivered_customer_date, '%Y%m%d')::INTEGER AS delivery_date_key,
       o.order_status, i.price, i.freight_value,
       t.payment_value, t.payment_type, t.installments, r.review_score,
       (o.order_delivered_customer_date::DATE - o.order_purchase_timestamp::DATE)::INTEGER
           AS delivery_days,
       o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late
FROM clean_order_items i
JOIN clean_orders o ON o.order_id = i.order_id
LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
LEFT JOIN clean_products p ON p.product_id = i.product_id
LEFT JOIN clean_sellers s ON s.seller_id = i.seller_id
LEFT JOIN order_payment_totals t ON t.order_id = i.order_id
LEFT JOIN clean_reviews r ON r.order_id = i.order_id
