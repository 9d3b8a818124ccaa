WITH keyed AS (
    SELECT *, date_trunc('day', meta_load_ts)::TIMESTAMP AS starts,
        xxh64([encode(vehicle_code), le64(driver_id), le64(epoch_us(booked_from)),
            le64(epoch_us(booked_to)), encode(purpose), encode(booking_state),
            le64(epoch_us(meta_load_ts)), encode(starts::VARCHAR), encode('9999-12-31 00:00:00'),
            le32(1)]) AS suk_booking_key
    FROM bronze_pool
), loaded AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY suk_booking_key ORDER BY meta_line_id DESC) = 1
), versions AS (
    SELECT *, TIMESTAMP '9999-12-31' AS ends, 1 AS meta_is_current FROM loaded
    UNION ALL
    SELECT *, starts - INTERVAL 1 DAY, 0
    FROM loaded WHERE meta_load_ts = (SELECT max(meta_load_ts) FROM loaded)
)
SELECT
    suk_booking_key, vehicle_code, driver_id, booked_from, booked_to, purpose, booking_state,
    meta_load_ts,
    strftime(starts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(ends, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    meta_is_current
FROM versions
