WITH readings AS (
    SELECT * FROM bronze_odometer
    QUALIFY odometer_km IS NOT NULL AND row_number() OVER (
        PARTITION BY vehicle_code, reading_date ORDER BY meta_load_ts DESC, meta_line_id DESC) = 1
)
SELECT r.vehicle_code, r.reading_date, r.odometer_km - earlier.odometer_km AS distance_km
FROM readings r
ASOF JOIN readings earlier
    ON r.vehicle_code = earlier.vehicle_code AND r.reading_date > earlier.reading_date
WHERE distance_km < 0
