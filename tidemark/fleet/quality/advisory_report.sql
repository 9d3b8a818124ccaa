WITH leases AS (
    SELECT km_limit, fuel_type = 'Elétrico' AS is_electric
    FROM dim_fleet_contract JOIN dim_vehicle USING (suk_vehicle_key, meta_is_current)
    WHERE meta_is_current AND contract_type = 'Alug. Operacional'
), days AS (
    SELECT * FROM fact_vehicle_daily_snapshot JOIN dim_vehicle USING (suk_vehicle_key)
    WHERE meta_is_current
), outliers AS (
    SELECT avg(nm_fuel_l / nm_actual_km) AS mean
    FROM days
    WHERE flg_is_active_vehicle = 1 AND nm_actual_km <> 0 AND buk_segment_key IS NOT NULL
    GROUP BY suk_vehicle_key, license_plate, buk_segment_key
    QUALIFY mean > 3 * stddev_samp(mean) OVER (PARTITION BY buk_segment_key)
), counts (check_name, violations) AS (
    SELECT 'check_one_last_move', count(*) FROM (
        SELECT 1 FROM silver_moves GROUP BY vehicle_code
        HAVING count(*) FILTER (meta_is_last_move = 'Y') > 1)
    UNION ALL
    SELECT 'check_electric_fuel', count(*) FROM days WHERE nm_fuel_l > 0 AND fuel_type = 'Elétrico'
    UNION ALL
    SELECT 'check_km_limit', count(*) FROM leases WHERE NOT is_electric AND km_limit > 2400000
    UNION ALL
    SELECT 'check_km_limit_electric', count(*) FROM leases WHERE is_electric AND km_limit > 180000
    UNION ALL
    SELECT 'check_count_comparison', (count(DISTINCT buk_vehicle_code) <= (
        SELECT count(DISTINCT buk_contract_code) FILTER (meta_is_current) FROM dim_fleet_contract
    ))::BIGINT
    FROM dim_vehicle WHERE meta_is_current
    UNION ALL
    SELECT 'check_lease_coverage', least(count(*), 1)
    FROM dim_fleet_contract
    WHERE meta_is_current AND contract_status = 'Activo'
        AND coalesce(year(contract_end_date), 2024) = 2024
        AND contract_type IS DISTINCT FROM 'Alug. Operacional'
    UNION ALL
    SELECT 'check_consumption_outliers', count(*) FROM outliers
)
SELECT *, if(violations = 0, 'pass', 'fail') AS status FROM counts
