SELECT
    xxh64([encode(vehicle_code), le64(driver_id), le64(epoch_us(booked_from)),
        le64(epoch_us(booked_to)), encode(purpose), encode(booking_state)]) AS suk_booking_key,
    meta_line_id, vehicle_code, driver_id, booked_from, booked_to, purpose, booking_state,
    meta_load_ts,
    TIMESTAMP '2024-03-01' AS meta_exec_date,
    (meta_load_ts = max(meta_load_ts) OVER ())::INT AS meta_is_current,
    TIMESTAMP '2024-03-01' AS meta_created_at
FROM bronze_pool
