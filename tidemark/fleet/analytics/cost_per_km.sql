WITH spent AS (
    SELECT vehicle_code, date_trunc('month', expense_ts)::DATE AS month_start,
        sum(amount)::DECIMAL(22, 2) AS total_amount
    FROM (SELECT DISTINCT * FROM bronze_expenses)
    WHERE vehicle_code IS NOT NULL AND expense_ts IS NOT NULL
    GROUP BY ALL
), readings AS (
    SELECT * FROM bronze_odometer
    WHERE vehicle_code IS NOT NULL AND reading_date IS NOT NULL
    QUALIFY odometer_km IS NOT NULL AND row_number() OVER (
        PARTITION BY vehicle_code, reading_date ORDER BY meta_load_ts DESC, meta_line_id DESC) = 1
), driven AS (
    SELECT r.vehicle_code, date_trunc('month', r.reading_date)::DATE AS month_start,
        sum(r.odometer_km - earlier.odometer_km)::BIGINT AS distance_km
    FROM readings r ASOF LEFT JOIN readings earlier
        ON r.vehicle_code = earlier.vehicle_code AND r.reading_date > earlier.reading_date
    GROUP BY ALL
)
SELECT *, if(distance_km > 0, total_amount::DOUBLE / distance_km, NULL) AS cost_per_km
FROM spent FULL JOIN driven USING (vehicle_code, month_start)
