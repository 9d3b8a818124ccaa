WITH counted AS (
    SELECT *, date_trunc('week', meta_load_ts)::TIMESTAMP + INTERVAL 7 DAY AS written_at
    FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), changes AS (
    SELECT * FROM counted
    WHERE meta_row_hash IS NOT NULL
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts)
), absences AS (
    SELECT * FROM (SELECT DISTINCT vehicle_code FROM counted),
        (SELECT DISTINCT meta_load_ts AS missed_at FROM bronze_vehicles)
    EXCEPT SELECT vehicle_code, meta_load_ts FROM counted
), deleted AS (
    SELECT a.vehicle_code, min(missed_at) FILTER (written_at < missed_at) AS deleted_at
    FROM absences a
    ASOF JOIN changes c ON a.vehicle_code = c.vehicle_code AND missed_at > c.meta_load_ts
    GROUP BY ALL
), versions AS (
    SELECT *, lead(meta_load_ts) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts) AS successor
    FROM changes LEFT JOIN deleted USING (vehicle_code)
    WHERE deleted_at IS NULL OR meta_load_ts < deleted_at
)
SELECT
    vehicle_code, vehicle_status, meta_row_hash, meta_load_ts,
    CASE WHEN successor IS NULL AND deleted_at IS NOT NULL
        THEN date_trunc('week', deleted_at)::TIMESTAMP + INTERVAL 7 DAY
        ELSE written_at END AS meta_exec_date,
    strftime(meta_load_ts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(coalesce(successor, deleted_at) - INTERVAL 1 MILLISECOND,
        TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    (successor IS NULL)::INT AS meta_is_current
FROM versions
