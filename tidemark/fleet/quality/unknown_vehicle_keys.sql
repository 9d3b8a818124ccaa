WITH uses AS (
    SELECT 'fact_vehicle_daily_snapshot' AS table_name, suk_vehicle_key, snapshot_date AS day
    FROM fact_vehicle_daily_snapshot
    UNION ALL
    SELECT 'dim_fleet_contract', suk_vehicle_key, meta_valid_from::DATE FROM dim_fleet_contract
)
SELECT table_name, suk_vehicle_key,
    count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM uses ANTI JOIN dim_vehicle USING (suk_vehicle_key)
GROUP BY ALL
