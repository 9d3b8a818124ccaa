WITH days AS (
    SELECT *, date_trunc('day', meta_load_ts)::TIMESTAMP AS starts,
        [license_plate, segment_code, fuel_type] AS content
    FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_code, starts ORDER BY meta_load_ts DESC, meta_line_id DESC) = 1
), versions AS (
    SELECT * FROM days
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY vehicle_code ORDER BY starts)
)
SELECT
    xxh64([encode(upper(trim(vehicle_code, ' ')) || '|' || starts)]) AS suk_vehicle_key,
    vehicle_code AS buk_vehicle_code, license_plate, segment_code AS buk_segment_key, fuel_type,
    strftime(starts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(lead(starts) OVER w - INTERVAL 1 DAY, TIMESTAMP '9999-12-31'),
        '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    lead(starts) OVER w IS NULL AS meta_is_current
FROM versions
WINDOW w AS (PARTITION BY vehicle_code ORDER BY starts)
