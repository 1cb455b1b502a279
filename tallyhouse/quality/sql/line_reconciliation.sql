WITH outcomes AS (
    SELECT unnest([
        'duplicate', 'no_price', 'no_order', 'not_sold', 'outside_calendar', 'reported'
    ]) AS outcome
), judged AS (
    SELECT coalesce(price, 0) + freight_value AS money,
           CASE WHEN row_no <> chosen_row_no THEN 'duplicate'
                WHEN price IS NULL THEN 'no_price'
                WHEN o.order_id IS NULL THEN 'no_order'
                WHEN coalesce(order_status, 'canceled') IN ('canceled', 'unavailable') THEN 'not_sold'
                WHEN year(order_purchase_timestamp) NOT BETWEEN 2016 AND 2020 THEN 'outside_calendar'
                ELSE 'reported' END AS outcome
    FROM typed_order_items i LEFT JOIN clean_orders o ON o.order_id = i.order_id
)
SELECT outcome, count(money) AS row_count, coalesce(sum(money), 0)::DECIMAL(18, 2) AS amount
FROM outcomes LEFT JOIN judged USING (outcome)
GROUP BY outcome
