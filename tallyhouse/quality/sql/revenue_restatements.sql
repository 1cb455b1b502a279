WITH known_orders AS (
    SELECT DISTINCT ON (order_id) * FROM typed_orders WHERE landed_at < '2019-10-01' ORDER BY row_no
), known_items AS (
    SELECT DISTINCT ON (order_id, order_item_id) * FROM typed_order_items
    WHERE row_no IN (SELECT row_no FROM raw_order_items WHERE landed_at < '2019-10-01')
    ORDER BY row_no
), reported AS (
    SELECT order_id, order_item_id, price + freight_value AS was,
           date_trunc('month', order_purchase_timestamp)::DATE AS order_month
    FROM known_items JOIN known_orders USING (order_id)
    WHERE price IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
        AND year(order_purchase_timestamp) BETWEEN 2016 AND 2020
)
SELECT order_month,
       sum(coalesce(was, 0))::DECIMAL(18, 2) AS reported_revenue,
       sum(if(was IS NULL, revenue, 0))::DECIMAL(18, 2) AS added,
       sum(if(revenue IS NULL, was, 0))::DECIMAL(18, 2) AS removed,
       sum(coalesce(revenue - was, 0))::DECIMAL(18, 2) AS repriced,
       sum(coalesce(revenue, 0))::DECIMAL(18, 2) AS current_revenue
FROM reported FULL JOIN sold_lines USING (order_id, order_item_id, order_month)
WHERE order_month < '2019-10-01'
GROUP BY order_month
ORDER BY order_month
