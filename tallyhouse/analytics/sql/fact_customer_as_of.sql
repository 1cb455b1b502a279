SELECT f.order_id, f.order_item_id, o.order_purchase_timestamp::DATE AS order_date,
       v.customer_id, v.valid_from, v.customer_city, v.customer_state,
       c.customer_state AS current_state
FROM load_fact_orders f
JOIN clean_orders o ON o.order_id = f.order_id
LEFT JOIN load_dim_customer v ON v.customer_id = o.customer_id
    AND (v.valid_to IS NULL OR v.valid_to > o.order_purchase_timestamp::DATE)
LEFT JOIN load_dim_customer c ON c.customer_id = o.customer_id AND c.is_current
QUALIFY row_number() OVER (PARTITION BY f.order_id, f.order_item_id ORDER BY v.valid_from) = 1
