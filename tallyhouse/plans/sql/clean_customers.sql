SELECT as_text(r.customer_id) AS customer_id,
       as_text(r.customer_unique_id) AS customer_unique_id,
       as_trimmed(r.customer_zip_code_prefix) AS customer_zip_code_prefix,
       coalesce(lower(as_trimmed(r.customer_city)), 'unknown') AS customer_city,
       coalesce(upper(as_trimmed(r.customer_state)), 'UNKNOWN') AS customer_state
FROM raw_customers r
QUALIFY row_number() OVER (PARTITION BY as_text(r.customer_id) ORDER BY row_no) = 1
