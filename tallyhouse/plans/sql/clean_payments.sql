SELECT as_text(r.order_id) AS order_id,
       as_text(r.payment_sequential) AS payment_sequential,
       coalesce(lower(as_trimmed(r.payment_type)), 'unknown') AS payment_type,
       coalesce(as_whole_number(r.payment_installments), 1) AS payment_installments,
       coalesce(as_amount(r.payment_value), 0)::DECIMAL(18, 2) AS payment_value
FROM raw_payments r
QUALIFY row_number() OVER (
    PARTITION BY as_text(r.order_id), as_text(r.payment_sequential) ORDER BY row_no
) = 1
