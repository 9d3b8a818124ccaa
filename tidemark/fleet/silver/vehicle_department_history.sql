WITH counted AS (
    SELECT * FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), latest AS (
    SELECT vehicle_code, license_plate, chassis_no FROM counted
    QUALIFY meta_load_ts = max(meta_load_ts) OVER (PARTITION BY vehicle_code)
), versions AS (
    SELECT vehicle_code, department_id, meta_load_ts FROM counted
    QUALIFY [department_id] IS DISTINCT FROM
        lag([department_id]) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts)
)
SELECT
    vehicle_code, department_id, lag(department_id) OVER w AS previous_department_id,
    license_plate, chassis_no, meta_load_ts,
    strftime(meta_load_ts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(lead(meta_load_ts) OVER w - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31'),
        '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    (lead(meta_load_ts) OVER w IS NULL)::INT AS meta_is_current
FROM versions JOIN latest USING (vehicle_code)
WINDOW w AS (PARTITION BY vehicle_code ORDER BY meta_load_ts)
