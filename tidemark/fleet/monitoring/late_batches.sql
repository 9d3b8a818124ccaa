WITH lines AS (
    SELECT 'bronze_vehicles' AS feed, meta_line_id, meta_load_ts, meta_arrival_ts FROM bronze_vehicles
    UNION SELECT 'bronze_contracts', meta_line_id, meta_load_ts, meta_arrival_ts FROM bronze_contracts
    UNION SELECT 'bronze_odometer', meta_line_id, meta_load_ts, meta_arrival_ts FROM bronze_odometer
    UNION SELECT 'bronze_expenses', meta_line_id, meta_load_ts, meta_arrival_ts FROM bronze_expenses
    UNION SELECT 'bronze_pool', meta_line_id, meta_load_ts, meta_arrival_ts FROM bronze_pool
    UNION SELECT 'bronze_departments', meta_line_id, meta_load_ts, meta_arrival_ts
        FROM bronze_departments
), batches AS (
    SELECT feed, meta_load_ts, min(meta_arrival_ts) AS first_arrival FROM lines GROUP BY ALL
), overtaken AS (
    SELECT b.feed, b.meta_load_ts, min(later.first_arrival) AS overtaken_at
    FROM batches b JOIN batches later ON later.feed = b.feed AND later.meta_load_ts > b.meta_load_ts
    GROUP BY ALL
)
SELECT
    feed, meta_load_ts, count(*) AS line_count,
    count(*) FILTER (meta_arrival_ts > overtaken_at) AS late_lines,
    late_lines = line_count AS whole_batch,
    overtaken_at, max(meta_arrival_ts) AS last_arrival_at
FROM lines JOIN overtaken USING (feed, meta_load_ts)
GROUP BY feed, meta_load_ts, overtaken_at
HAVING late_lines > 0
