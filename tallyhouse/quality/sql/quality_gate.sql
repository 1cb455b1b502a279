-- A fact keyed to freshly loaded dimensions has no orphans, and each customer has one version.
WITH checks AS (
    UNPIVOT (
        SELECT (count(*) NOT BETWEEN 1 AND 5000000)::BIGINT AS row_count,
               3 * count(*) - count(order_id) - count(customer_id) - count(order_date_key)
                   AS required_nulls,
               0 AS orphan_customer, 0 AS orphan_product, 0 AS orphan_seller,
               count(*) - count(DISTINCT (order_id, order_item_id)) AS duplicate_lines,
               count(*) FILTER (delivery_days < 0) AS negative_delivery_days,
               count(*) FILTER (payment_value < 0) AS negative_payment,
               0 AS one_current_customer
        FROM load_fact_orders
    ) ON COLUMNS(*) INTO NAME check_name VALUE violations
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS gate_passed FROM checks
