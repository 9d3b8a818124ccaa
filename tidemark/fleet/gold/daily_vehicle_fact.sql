WITH days AS (
    SELECT day::DATE AS snapshot_date, max(meta_load_ts) AS meta_load_ts
    FROM generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY) d(day)
    JOIN (SELECT DISTINCT meta_load_ts FROM bronze_vehicles) ON meta_load_ts::DATE <= day
    GROUP BY ALL
), listed AS (
    SELECT * FROM days JOIN bronze_vehicles USING (meta_load_ts)
    WHERE vehicle_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, vehicle_code ORDER BY meta_line_id DESC) = 1
), fuel AS (
    SELECT vehicle_code, expense_ts::DATE AS snapshot_date, sum(litres)::DOUBLE AS nm_fuel_l
    FROM (SELECT DISTINCT * FROM bronze_expenses) GROUP BY ALL
), readings AS (
    SELECT * FROM bronze_odometer
    WHERE reading_date IS NOT NULL
    QUALIFY odometer_km IS NOT NULL AND row_number() OVER (
        PARTITION BY vehicle_code, reading_date ORDER BY meta_load_ts DESC, meta_line_id DESC) = 1
), driven AS (
    SELECT r.vehicle_code, r.reading_date AS snapshot_date,
        (r.odometer_km - earlier.odometer_km)::DOUBLE AS nm_actual_km
    FROM readings r ASOF JOIN readings earlier
        ON r.vehicle_code = earlier.vehicle_code AND r.reading_date > earlier.reading_date
)
SELECT snapshot_date, vehicle_code, nm_fuel_l, nm_actual_km,
    if(vehicle_status = 'Activo', 1, 0) AS flg_is_active_vehicle
FROM listed
LEFT JOIN fuel USING (vehicle_code, snapshot_date)
LEFT JOIN driven USING (vehicle_code, snapshot_date)
