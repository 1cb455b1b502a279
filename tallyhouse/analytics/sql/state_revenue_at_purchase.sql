WITH lines AS (
    SELECT l.order_month, l.revenue, a.customer_state, a.current_state,
           unnest(list_distinct([a.customer_state, a.current_state])) AS state
    FROM sold_lines l JOIN fact_customer_as_of a USING (order_id, order_item_id)
)
SELECT order_month, state,
       sum(if(state = customer_state, revenue, 0))::DECIMAL(18, 2) AS revenue_at_purchase,
       sum(if(state = current_state, revenue, 0))::DECIMAL(18, 2) AS revenue_current,
       count(*) FILTER (state <> current_state) AS moved_lines
FROM lines
WHERE state IS NOT NULL
GROUP BY ALL
