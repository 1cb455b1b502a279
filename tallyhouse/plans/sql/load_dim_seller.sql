WITH sellers AS (
    SELECT row_no, landed_at, as_text(r.seller_id) AS seller_id,
           coalesce(lower(as_trimmed(r.seller_city)), 'unknown') AS seller_city,
           coalesce(upper(as_trimmed(r.seller_state)), 'UNKNOWN') AS seller_state
    FROM raw_sellers r
), earlier AS (
    SELECT DISTINCT ON (seller_id) * FROM sellers WHERE landed_at < '2019-10-01' ORDER BY row_no
)
SELECT s.seller_id, s.seller_city, s.seller_state,
       CASE WHEN e.seller_id IS NULL THEN 'inserted'
            WHEN e.seller_city = s.seller_city AND e.seller_state = s.seller_state THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM clean_sellers s LEFT JOIN earlier e ON e.seller_id = s.seller_id
WHERE s.seller_id IS NOT NULL
