SELECT *, min(row_no) OVER (PARTITION BY order_id, order_item_id) AS chosen_row_no
FROM (
    SELECT row_no,
           as_text(r.order_id) AS order_id,
           coalesce(as_text(r.order_item_id), '1') AS order_item_id,
           as_text(r.product_id) AS product_id,
           as_text(r.seller_id) AS seller_id,
           as_text(r.shipping_limit_date) AS shipping_limit_date,
           as_amount(r.price) AS price,
           coalesce(as_amount(r.freight_value), 0)::DECIMAL(18, 2) AS freight_value
    FROM raw_order_items r
)
