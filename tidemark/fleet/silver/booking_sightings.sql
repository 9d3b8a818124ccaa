WITH keyed AS (
    SELECT *, date_trunc('day', meta_load_ts)::TIMESTAMP AS starts,
        xxh64([encode(vehicle_code), le64(driver_id), le64(epoch_us(booked_from)),
            le64(epoch_us(booked_to)), encode(purpose), encode(booking_state)]) AS suk_booking_key
    FROM bronze_pool
), versions AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY suk_booking_key, starts ORDER BY meta_line_id DESC) = 1
)
SELECT
    suk_booking_key, vehicle_code, driver_id, booked_from, booked_to, purpose, booking_state,
    strftime(starts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(lead(starts) OVER w, TIMESTAMP '9999-12-31'),
        '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    (lead(starts) OVER w IS NULL)::INT AS meta_is_current
FROM versions
WINDOW w AS (PARTITION BY suk_booking_key ORDER BY starts)
