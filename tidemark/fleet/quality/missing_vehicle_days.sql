WITH missing AS (
    SELECT buk_vehicle_code, day::DATE AS day
    FROM dim_vehicle
    JOIN generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY) d(day)
        ON day BETWEEN meta_valid_from::DATE AND meta_valid_to::DATE
    WHERE buk_vehicle_code IS NOT NULL
    EXCEPT
    SELECT buk_vehicle_code, snapshot_date
    FROM dim_vehicle JOIN fact_vehicle_daily_snapshot USING (suk_vehicle_key)
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY buk_vehicle_code ORDER BY day))::INT AS run
    FROM missing
)
SELECT buk_vehicle_code, min(day) AS gap_from, max(day) AS gap_to, count(*) AS missing_days
FROM runs
GROUP BY buk_vehicle_code, run
