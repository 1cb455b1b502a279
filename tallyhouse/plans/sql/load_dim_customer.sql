WITH exports AS (
    SELECT * FROM past_customers WHERE export_date < DATE '2020-01-01'
    UNION ALL BY NAME
    SELECT *, DATE '2020-01-01' AS export_date FROM raw_customers
), snapshots AS (
    SELECT as_text(e.customer_id) AS customer_id,
           coalesce(lower(as_trimmed(e.customer_city)), 'unknown') AS customer_city,
           coalesce(upper(as_trimmed(e.customer_state)), 'UNKNOWN') AS customer_state,
           as_trimmed(customer_zip_code_prefix) AS customer_zip_prefix,
           export_date AS valid_from
    FROM exports e
    QUALIFY row_number() OVER (PARTITION BY export_date, e.customer_id ORDER BY row_no) = 1
), moves AS (
    SELECT * FROM snapshots
    WHERE customer_id IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY customer_city IS DISTINCT FROM lag(customer_city) OVER history
        OR customer_state IS DISTINCT FROM lag(customer_state) OVER history
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM moves
