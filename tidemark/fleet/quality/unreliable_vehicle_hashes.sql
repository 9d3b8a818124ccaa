WITH counted AS (
    SELECT *, [license_plate, chassis_no, segment_code, fuel_type, vehicle_status,
        department_id::VARCHAR, notes] AS content
    FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), compared AS (
    SELECT vehicle_code, meta_load_ts, lag(meta_load_ts) OVER w AS previous_load_ts,
        meta_row_hash = lag(meta_row_hash) OVER w AS same_hash,
        content IS NOT DISTINCT FROM lag(content) OVER w AS same_values
    FROM counted
    WINDOW w AS (PARTITION BY vehicle_code ORDER BY meta_load_ts)
)
SELECT vehicle_code, meta_load_ts, previous_load_ts,
    if(same_hash, 'missed_change', 'false_change') AS problem
FROM compared
WHERE same_hash <> same_values
