SELECT suk_vehicle_key, nm_fuel_l
FROM fact_vehicle_daily_snapshot JOIN dim_vehicle USING (suk_vehicle_key)
WHERE nm_fuel_l > 0 AND meta_is_current AND fuel_type = 'Elétrico'
