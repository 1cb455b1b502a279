WITH declared AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND column_name NOT IN ('row_no', 'landed_at')
), cells AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies
    FROM export_cells
)
SELECT table_name, column_name, count(copies) AS row_count,
       count(copies) - count(value) AS missing_count,
       count(*) FILTER (value <> as_trimmed(value)) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
