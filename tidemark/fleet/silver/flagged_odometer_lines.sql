SELECT
    meta_line_id, vehicle_code, reading_date, odometer_km, meta_load_ts,
    if(vehicle_code IS NOT NULL AND row_number() OVER w = 1, 'Y', 'N') AS meta_is_last_move
FROM (SELECT DISTINCT * FROM bronze_odometer)
WINDOW w AS (
    PARTITION BY vehicle_code
    ORDER BY reading_date DESC NULLS LAST, meta_load_ts DESC, meta_line_id DESC)
