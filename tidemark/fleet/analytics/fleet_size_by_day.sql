SELECT day::DATE AS fleet_date, buk_segment_key,
    count(DISTINCT buk_vehicle_code) AS vehicles,
    count(DISTINCT buk_vehicle_code) FILTER (fuel_type = 'Elétrico') AS electric_vehicles
FROM generate_series(DATE '2023-03-01', DATE '2024-02-29', INTERVAL 1 DAY) d(day)
JOIN dim_vehicle ON day BETWEEN meta_valid_from::DATE AND meta_valid_to::DATE
WHERE buk_vehicle_code IS NOT NULL
GROUP BY ALL
