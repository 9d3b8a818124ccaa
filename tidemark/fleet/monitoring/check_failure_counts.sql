WITH elements AS (
    SELECT job_name, logged_at, unnest(results) AS r
    FROM (SELECT DISTINCT ON (log_id) * FROM run_log WHERE stage = 'test')
)
SELECT
    job_name, r.node AS check_name, count(*) AS executions,
    count(*) FILTER (r.status = 'fail' AND r.blocking) AS blocking_failures,
    count(*) FILTER (r.status = 'warn' OR r.status = 'fail' AND r.blocking IS NOT TRUE)
        AS non_blocking_failures,
    count(*) FILTER (r.status = 'error') AS errors,
    max(logged_at) FILTER (r.status = 'fail' AND r.blocking) AS last_blocked_at
FROM elements
WHERE r IS NOT NULL
GROUP BY ALL
