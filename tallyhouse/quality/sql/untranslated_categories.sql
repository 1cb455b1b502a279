SELECT p.category_name, count(*) AS products,
       sum((SELECT count(*) FROM clean_order_items i WHERE i.product_id = p.product_id))::BIGINT
           AS line_items,
       count(t.category_name) > 0 AS listed
FROM clean_products p LEFT JOIN category_translations t ON t.category_name = p.category_name
WHERE t.english IS NULL
GROUP BY p.category_name
