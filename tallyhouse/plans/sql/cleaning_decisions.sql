-- Every raw row of the seven cleaned tables, with the row chosen for its key.
SELECT 'raw_customers' AS table_name, row_no,
       min(row_no) OVER (PARTITION BY as_text(customer_id)) AS chosen_row_no,
       NULL AS drop_reason,
       2 - list_count([as_text(customer_city), as_text(customer_state)]) AS missing_values
FROM raw_customers
UNION ALL
SELECT 'raw_sellers', row_no, min(row_no) OVER (PARTITION BY as_text(seller_id)), NULL,
       2 - list_count([as_text(seller_city), as_text(seller_state)])
FROM raw_sellers
UNION ALL
SELECT 'raw_products', row_no, min(row_no) OVER (PARTITION BY as_text(product_id)), NULL,
       1 - list_count([as_text(product_category_name)])
FROM raw_products
UNION ALL
SELECT 'raw_orders', row_no, min(row_no) OVER (PARTITION BY as_text(order_id)),
       CASE WHEN as_time(order_purchase_timestamp) IS NULL THEN 'no_purchase_time' END,
       5 - list_count([
           as_text(order_purchase_timestamp), as_text(order_approved_at),
           as_text(order_delivered_carrier_date), as_text(order_delivered_customer_date),
           as_text(order_estimated_delivery_date)
       ])
FROM raw_orders
UNION ALL
SELECT 'raw_order_items', row_no,
       min(row_no) OVER (PARTITION BY as_text(order_id), coalesce(as_text(order_item_id), '1')),
       CASE WHEN as_amount(price) IS NULL THEN 'no_price' END,
       2 - list_count([as_text(price), as_text(freight_value)])
FROM raw_order_items
UNION ALL
SELECT 'raw_payments', row_no,
       min(row_no) OVER (PARTITION BY as_text(order_id), as_text(payment_sequential)), NULL,
       1 - list_count([as_text(payment_value)])
FROM raw_payments
UNION ALL
SELECT 'raw_reviews', row_no, max(row_no) OVER (PARTITION BY as_text(order_id)),
       CASE WHEN as_whole_number(review_score) IS NULL THEN 'no_score' END,
       1 - list_count([as_text(review_score)])
FROM raw_reviews
