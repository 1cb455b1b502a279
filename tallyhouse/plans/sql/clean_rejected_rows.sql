SELECT table_name, row_no,
       CASE WHEN row_no = d.chosen_row_no THEN drop_reason ELSE 'duplicate' END AS reason,
       nullif(d.chosen_row_no, row_no) AS chosen_row_no
FROM cleaning_decisions d
WHERE row_no <> d.chosen_row_no OR drop_reason IS NOT NULL
