WITH snapshots AS (
    SELECT meta_load_ts, count(*) AS rows_read, row_number() OVER (ORDER BY meta_load_ts) AS position
    FROM bronze_vehicles GROUP BY meta_load_ts
), counted AS (
    SELECT vehicle_code, meta_row_hash, position,
        position = min(position) OVER (PARTITION BY vehicle_code) AS is_first
    FROM bronze_vehicles JOIN snapshots USING (meta_load_ts)
    WHERE vehicle_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), outcomes AS (
    SELECT coalesce(n.position, o.position + 1) AS position, CASE
        WHEN n.position IS NULL THEN 'deleted'
        WHEN n.is_first THEN 'inserted'
        WHEN o.position IS NULL THEN 'returned'
        WHEN o.meta_row_hash <> n.meta_row_hash THEN 'changed'
        ELSE 'unchanged' END AS outcome
    FROM counted o
    FULL JOIN counted n ON n.vehicle_code = o.vehicle_code AND n.position = o.position + 1
)
SELECT
    meta_load_ts, rows_read,
    rows_read - count(*) FILTER (outcome <> 'deleted') AS set_aside,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'returned') AS returned,
    count(*) FILTER (outcome = 'changed') AS changed,
    count(*) FILTER (outcome = 'unchanged') AS unchanged,
    count(*) FILTER (outcome = 'deleted') AS deleted
FROM snapshots LEFT JOIN outcomes USING (position)
GROUP BY meta_load_ts, rows_read
