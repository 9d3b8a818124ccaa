SELECT suk_vehicle_key, buk_vehicle_code, license_plate, buk_segment_key, fuel_type,
    meta_valid_to = TIMESTAMP '9999-12-31' AS is_live,
    if(is_live, NULL, meta_valid_to::DATE) AS last_valid_date
FROM dim_vehicle
WHERE meta_is_current
