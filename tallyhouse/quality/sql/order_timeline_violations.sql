WITH milestones (order_id, customer_id, status, purchase, approved, carrier, delivered, estimate) AS (
    SELECT * FROM clean_orders WHERE order_id IS NOT NULL
), gaps AS (
    UNPIVOT (
        SELECT order_id,
               date_diff('second', approved, purchase) AS approved_before_purchase,
               date_diff('second', carrier, approved) AS carrier_before_approved,
               date_diff('second', delivered, carrier) AS delivered_before_carrier,
               date_diff('second', delivered, purchase) AS delivered_before_purchase,
               date_diff('second', estimate, purchase) AS estimate_before_purchase
        FROM milestones
    ) ON COLUMNS(* EXCLUDE (order_id)) INTO NAME rule VALUE gap_seconds
)
SELECT * FROM gaps WHERE gap_seconds > 0
UNION ALL
SELECT order_id, 'delivered_without_time', NULL
FROM milestones WHERE status = 'delivered' AND delivered IS NULL
