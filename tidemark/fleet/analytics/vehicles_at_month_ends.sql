SELECT DISTINCT last_day(month) AS as_of_date,
    suk_vehicle_key, buk_vehicle_code, license_plate, buk_segment_key, fuel_type
FROM generate_series(DATE '2023-03-01', DATE '2024-02-01', INTERVAL 1 MONTH) m(month)
JOIN dim_vehicle ON last_day(month) BETWEEN meta_valid_from::DATE AND meta_valid_to::DATE
