WITH counted AS (
    SELECT * FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), opened AS (
    SELECT vehicle_code, min(meta_load_ts) AS opened_at
    FROM counted WHERE meta_row_hash IS NOT NULL GROUP BY ALL
), deleted AS (
    SELECT o.vehicle_code, min(s.meta_load_ts) AS deleted_at
    FROM opened o
    JOIN (SELECT DISTINCT meta_load_ts FROM bronze_vehicles) s ON s.meta_load_ts > opened_at
    ANTI JOIN counted c ON c.vehicle_code = o.vehicle_code AND c.meta_load_ts = s.meta_load_ts
    GROUP BY ALL
), versions AS (
    SELECT * FROM counted LEFT JOIN deleted USING (vehicle_code)
    WHERE meta_row_hash IS NOT NULL AND (deleted_at IS NULL OR meta_load_ts < deleted_at)
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts)
)
SELECT
    xxh64([encode(upper(trim(vehicle_code, ' ')) || '|' || date_trunc('second', meta_load_ts))])
        AS suk_vehicle_key,
    vehicle_code, license_plate, segment_code, fuel_type, vehicle_status, department_id,
    meta_row_hash, meta_load_ts,
    strftime(meta_load_ts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(coalesce(lead(meta_load_ts) OVER w, deleted_at) - INTERVAL 1 MILLISECOND,
        TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    (lead(meta_load_ts) OVER w IS NULL)::INT AS meta_is_current
FROM versions
WINDOW w AS (PARTITION BY vehicle_code ORDER BY meta_load_ts)
