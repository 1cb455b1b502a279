SELECT * EXCLUDE (row_no, chosen_row_no)
FROM typed_order_items
WHERE row_no = chosen_row_no AND price IS NOT NULL
