WITH counted AS (
    SELECT * FROM bronze_odometer
    WHERE vehicle_code IS NOT NULL AND reading_date IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_code, reading_date, meta_load_ts ORDER BY meta_line_id DESC) = 1
), changes AS (
    SELECT * FROM counted
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY vehicle_code, reading_date ORDER BY meta_load_ts)
)
SELECT
    xxh64([encode(upper(trim(vehicle_code || ',' || reading_date, ' ')))]) AS suk_reading_key,
    vehicle_code, reading_date, odometer_km, reading_source, meta_row_hash, meta_load_ts
FROM changes
QUALIFY meta_load_ts = max(meta_load_ts) OVER (PARTITION BY vehicle_code, reading_date)
