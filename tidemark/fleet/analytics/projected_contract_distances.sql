WITH owners AS (
    SELECT suk_vehicle_key, min(buk_vehicle_code) AS vehicle FROM dim_vehicle GROUP BY ALL
), contracts AS (
    SELECT DISTINCT buk_contract_code, suk_vehicle_key, contract_start_date, contract_end_date,
        km_limit, vehicle
    FROM dim_fleet_contract JOIN owners USING (suk_vehicle_key)
    WHERE meta_is_current AND contract_status = 'Activo' AND km_limit > 0
        AND buk_contract_code IS NOT NULL
), days AS (
    SELECT vehicle, snapshot_date, nm_actual_km
    FROM fact_vehicle_daily_snapshot JOIN owners USING (suk_vehicle_key)
    WHERE nm_actual_km IS NOT NULL
)
SELECT
    buk_contract_code, suk_vehicle_key, contract_start_date, contract_end_date, km_limit,
    count(DISTINCT snapshot_date) AS observed_days, sum(nm_actual_km) AS driven_km,
    driven_km / observed_days * (contract_end_date - contract_start_date + 1) AS projected_km,
    projected_km / km_limit AS limit_share
FROM contracts JOIN days USING (vehicle)
WHERE snapshot_date BETWEEN contract_start_date AND contract_end_date
GROUP BY 1, 2, 3, 4, 5
