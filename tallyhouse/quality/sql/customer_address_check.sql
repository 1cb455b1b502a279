-- DuckDB's edit distance counts bytes, so both names are first spelled in one-byte characters.
WITH located AS (
    SELECT c.*, lower(as_trimmed(g.city)) AS geo_city, upper(as_trimmed(g.state)) AS geo_state,
           array_to_string(list_distinct(regexp_extract_all(customer_city || geo_city, '(?s).')), '')
               AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM clean_customers c
    LEFT JOIN load_dim_geography g ON g.zip_code_prefix = c.customer_zip_code_prefix
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, geo_city, geo_state,
       levenshtein(
           translate(nullif(customer_city, 'unknown'), coalesce(letters, ''), bytes),
           translate(geo_city, coalesce(letters, ''), bytes)
       )::INTEGER AS edits,
       CASE WHEN geo_city IS NULL OR geo_state IS NULL THEN 'no_geography'
            WHEN customer_city = 'unknown' OR customer_state = 'UNKNOWN' THEN 'fillable'
            WHEN customer_state <> geo_state THEN 'other_state'
            WHEN edits = 0 THEN 'match'
            WHEN edits <= 2 THEN 'misspelled'
            ELSE 'other_city' END AS verdict
FROM located
