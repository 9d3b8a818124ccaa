WITH elements AS (
    SELECT log_id, logged_at, stage, unnest(results) AS r, generate_subscripts(results, 1) AS position
    FROM (SELECT DISTINCT ON (log_id) * FROM run_log WHERE stage <> 'test')
)
SELECT
    logged_at::DATE AS log_date, stage, r.node AS node,
    count(*) FILTER (r.status = 'success') AS successes,
    count(*) FILTER (r.status IS DISTINCT FROM 'success') AS failures,
    sum(r.execution_time) FILTER (r.status = 'success') AS total_seconds,
    max(r.execution_time) FILTER (r.status = 'success') AS max_seconds,
    last(left(r.message, 200) ORDER BY logged_at, log_id, position)
        FILTER (r.status IS DISTINCT FROM 'success' AND r.message <> '') AS last_error
FROM elements
WHERE r IS NOT NULL
GROUP BY ALL
