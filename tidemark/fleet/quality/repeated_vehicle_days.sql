SELECT suk_vehicle_key, snapshot_date, count(*) AS dup,
    count(DISTINCT [nm_fuel_l, nm_actual_km, flg_is_active_vehicle]) AS variants
FROM fact_vehicle_daily_snapshot
GROUP BY ALL
HAVING dup > 1
