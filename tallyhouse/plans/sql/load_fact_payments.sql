WITH weighed AS (
    SELECT *, greatest((price + freight_value) * 100, 0)::HUGEINT AS own,
           if(sum(own) OVER (PARTITION BY order_id) = 0, 1, own) AS weight
    FROM load_fact_orders
), totals AS (
    SELECT order_id, payment_type, (sum(payment_value) * 100)::HUGEINT AS paid
    FROM clean_payments GROUP BY ALL
), shares AS (
    SELECT w.order_id, order_item_id, t.payment_type, product_id, seller_id, order_date_key, paid,
           sum(weight) OVER (PARTITION BY w.order_id, t.payment_type) AS all_weight,
           abs(paid) * weight // all_weight AS cents, abs(paid) * weight % all_weight AS lost
    FROM weighed w JOIN totals t ON t.order_id = w.order_id
)
SELECT order_id, order_item_id, payment_type, product_id, seller_id, order_date_key,
       ((sign(paid) * (cents + (
           row_number() OVER (payment ORDER BY lost DESC, order_item_id)
           <= abs(paid) - sum(cents) OVER payment
       )::INTEGER))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS allocated_value
FROM shares
WINDOW payment AS (PARTITION BY order_id, payment_type)
