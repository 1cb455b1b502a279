WITH amounts AS (
    SELECT order_id, sum(billed)::DECIMAL(18, 2) AS billed, sum(paid)::DECIMAL(18, 2) AS paid
    FROM (
        SELECT order_id, price + freight_value AS billed FROM clean_order_items
        UNION ALL BY NAME
        SELECT order_id, payment_value AS paid FROM clean_payments
    )
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, order_status, billed, paid,
       (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(18, 2) AS difference,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN billed IS NULL THEN 'no_lines'
            WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM amounts LEFT JOIN clean_orders USING (order_id)
WHERE billed IS DISTINCT FROM paid
