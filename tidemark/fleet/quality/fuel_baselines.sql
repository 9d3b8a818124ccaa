WITH pairs AS (
    SELECT buk_segment_key, fuel_type, nm_actual_km AS km, nm_fuel_l AS litres,
        snapshot_date < DATE '2024-02-16' AS trains
    FROM fact_vehicle_daily_snapshot JOIN dim_vehicle USING (suk_vehicle_key)
    WHERE flg_is_active_vehicle = 1 AND meta_is_current AND nm_fuel_l > 0 AND nm_actual_km > 0
), fitted AS (
    SELECT *,
        regr_intercept(litres, km) FILTER (trains) OVER w AS base_litres,
        regr_slope(litres, km) FILTER (trains) OVER w AS litres_per_km
    FROM pairs
    WINDOW w AS (PARTITION BY buk_segment_key, fuel_type)
)
SELECT
    buk_segment_key, fuel_type,
    count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows,
    base_litres, litres_per_km,
    sqrt(avg(pow(litres - base_litres - litres_per_km * km, 2)) FILTER (NOT trains)) AS test_rmse
FROM fitted
GROUP BY ALL
HAVING train_rows >= 10 AND count(DISTINCT km) FILTER (trains) >= 2
