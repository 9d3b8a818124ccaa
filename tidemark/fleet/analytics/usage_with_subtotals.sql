WITH described AS (
    SELECT DISTINCT ON (suk_vehicle_key) * FROM dim_vehicle
    ORDER BY meta_valid_to DESC, buk_segment_key NULLS LAST, fuel_type NULLS LAST
), days AS (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start
    FROM fact_vehicle_daily_snapshot LEFT JOIN described USING (suk_vehicle_key)
)
SELECT
    (3 - grouping(month_start) - grouping(buk_segment_key) - grouping(fuel_type))::INT AS depth,
    month_start, buk_segment_key, fuel_type,
    count(*) AS vehicle_days, count(*) FILTER (flg_is_active_vehicle = 1) AS active_days,
    sum(nm_actual_km) AS total_km, sum(nm_fuel_l) AS total_fuel_l
FROM days
GROUP BY ROLLUP (month_start, buk_segment_key, fuel_type)
