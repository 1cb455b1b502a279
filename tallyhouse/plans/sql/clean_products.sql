WITH chosen AS (
    SELECT as_text(r.product_id) AS product_id,
           coalesce(as_text(product_category_name), 'unknown') AS category_name,
           as_double(product_weight_g) AS weight, as_double(product_length_cm) AS length,
           as_double(product_height_cm) AS height, as_double(product_width_cm) AS width
    FROM raw_products r
    QUALIFY row_number() OVER (PARTITION BY as_text(r.product_id) ORDER BY row_no) = 1
)
SELECT product_id, category_name, coalesce(english, category_name) AS category_name_en,
       coalesce(weight, (SELECT median(weight) FROM chosen)) AS weight_g,
       coalesce(length, (SELECT median(length) FROM chosen)) AS length_cm,
       coalesce(height, (SELECT median(height) FROM chosen)) AS height_cm,
       coalesce(width, (SELECT median(width) FROM chosen)) AS width_cm
FROM chosen LEFT JOIN category_translations USING (category_name)
