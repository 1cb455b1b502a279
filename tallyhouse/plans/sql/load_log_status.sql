WITH log AS (
    SELECT *, status = 'success' AS ok,
           max(log_id) FILTER (status = 'success') OVER (PARTITION BY table_name) AS success_id
    FROM load_log
)
SELECT table_name,
       coalesce(max(last_loaded_at) FILTER (ok), TIMESTAMP '1970-01-01') AS watermark,
       count(*) AS runs,
       count(*) FILTER (NOT ok) AS failed_runs,
       coalesce(sum(rows_loaded) FILTER (ok), 0)::BIGINT AS rows_loaded,
       last(status ORDER BY log_id) AS last_status,
       last(error_message ORDER BY log_id) AS last_error,
       count(*) FILTER (success_id IS NULL OR log_id > success_id) AS failures_since_success
FROM log
GROUP BY table_name
