WITH progress AS (
    SELECT job_name, stage,
        max(try_strptime(trim(exec_date, ' ')[:19], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE) FILTER (
            status = 'SUCCESSFUL'
            AND trim(exec_date, ' ') ~ '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?'
        ) AS last_date
    FROM run_log WHERE stage <> 'test' GROUP BY ALL
)
SELECT job_name, stage,
    unnest(generate_series(coalesce(last_date + 1, DATE '2024-02-28'), DATE '2024-02-28',
        INTERVAL 1 DAY))::DATE AS run_date,
    last_date
FROM progress
