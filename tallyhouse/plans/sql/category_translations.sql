SELECT as_text(product_category_name) AS category_name,
       as_text(product_category_name_english) AS english
FROM raw_category_names
QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY row_no) = 1
