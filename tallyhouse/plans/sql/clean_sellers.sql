SELECT as_text(r.seller_id) AS seller_id,
       as_text(r.seller_zip_code_prefix) AS seller_zip_code_prefix,
       coalesce(lower(as_trimmed(r.seller_city)), 'unknown') AS seller_city,
       coalesce(upper(as_trimmed(r.seller_state)), 'UNKNOWN') AS seller_state
FROM raw_sellers r
QUALIFY row_number() OVER (PARTITION BY as_text(r.seller_id) ORDER BY row_no) = 1
