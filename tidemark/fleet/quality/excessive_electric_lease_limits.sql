SELECT suk_vehicle_key, km_limit
FROM dim_fleet_contract JOIN dim_vehicle USING (suk_vehicle_key, meta_is_current)
WHERE meta_is_current AND contract_type = 'Alug. Operacional'
    AND km_limit > 180000 AND fuel_type = 'Elétrico'
