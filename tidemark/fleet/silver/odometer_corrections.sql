WITH counted AS (
    SELECT * FROM bronze_odometer
    WHERE vehicle_code IS NOT NULL AND reading_date IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_code, reading_date, meta_load_ts ORDER BY meta_line_id DESC) = 1
), versions AS (
    SELECT * FROM counted
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY vehicle_code, reading_date ORDER BY meta_load_ts)
)
SELECT
    xxh64([encode(upper(trim(vehicle_code || ',' || reading_date, ' '))
        || '|' || date_trunc('second', meta_load_ts))]) AS suk_reading_key,
    vehicle_code AS asset_code, reading_date AS read_on, odometer_km, reading_source, meta_row_hash,
    meta_load_ts AS batch_ts,
    strftime(meta_load_ts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(lead(meta_load_ts) OVER w - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31'),
        '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    (lead(meta_load_ts) OVER w IS NULL)::INT AS meta_is_current
FROM versions
WINDOW w AS (PARTITION BY vehicle_code, reading_date ORDER BY meta_load_ts)
