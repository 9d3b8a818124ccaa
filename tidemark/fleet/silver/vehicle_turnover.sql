WITH lines AS (
    SELECT DISTINCT meta_line_id, vehicle_code, license_plate, vehicle_status, department_id,
        meta_row_hash, meta_load_ts, max(meta_load_ts) OVER () AS latest
    FROM bronze_vehicles
    QUALIFY vehicle_code IS NULL
        OR meta_line_id = max(meta_line_id) OVER (PARTITION BY vehicle_code, meta_load_ts)
), earlier AS (
    SELECT * EXCLUDE (latest) FROM lines WHERE meta_load_ts < latest
), states AS (
    -- Every vehicle in every earlier snapshot, but for rows without a hash. A null hash is absence.
    SELECT * FROM (SELECT DISTINCT vehicle_code FROM earlier WHERE vehicle_code IS NOT NULL)
    JOIN (SELECT DISTINCT meta_load_ts FROM earlier) ON true
    LEFT JOIN earlier USING (vehicle_code, meta_load_ts)
    WHERE meta_line_id IS NULL OR meta_row_hash IS NOT NULL
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts)
), stored AS (
    SELECT *, lead(meta_load_ts) OVER w AS ended,
        lead(meta_row_hash IGNORE NULLS) OVER w IS NULL AS is_last
    FROM states
    WINDOW w AS (PARTITION BY vehicle_code ORDER BY meta_load_ts)
    QUALIFY meta_row_hash IS NOT NULL
), closing AS (
    SELECT * EXCLUDE (latest) FROM lines WHERE meta_load_ts = latest
), versions AS (
    SELECT s.*, CASE
        WHEN NOT is_last THEN 'retired'
        WHEN ended IS NOT NULL THEN if(c.vehicle_code IS NULL, 'kept', 'retired')
        WHEN c.vehicle_code IS NULL THEN 'deleted'
        WHEN s.meta_row_hash <> c.meta_row_hash THEN 'superseded'
        ELSE 'kept' END AS fate
    FROM stored s LEFT JOIN closing c ON c.vehicle_code = s.vehicle_code
    UNION ALL BY NAME
    SELECT c.*, 'inserted' AS fate
    FROM closing c LEFT JOIN stored s ON c.vehicle_code = s.vehicle_code AND s.ended IS NULL
    WHERE s.vehicle_code IS NULL OR s.meta_row_hash <> c.meta_row_hash
)
SELECT
    meta_line_id, vehicle_code, license_plate, vehicle_status, department_id, meta_row_hash,
    if(fate IN ('deleted', 'inserted'), TIMESTAMP '2024-03-01', TIMESTAMP '2024-02-29')
        AS meta_exec_date,
    strftime(meta_load_ts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(if(fate IN ('superseded', 'deleted'), (SELECT max(latest) FROM lines), ended)
        - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    (fate NOT IN ('superseded', 'retired'))::INT AS meta_is_current
FROM versions
