SELECT
    unnest(['suk_vehicle_key', 'buk_vehicle_code', 'license_plate', 'fuel_type', '*']) AS object_name,
    unnest(['Version key', 'The vehicle''s code', NULL, 'Elétrico; or a fuel', 'Current vehicles'])
        AS description,
    unnest([count(suk_vehicle_key), count(buk_vehicle_code), count(license_plate), count(fuel_type),
        count(*)]) AS filled_rows
FROM dim_vehicle
WHERE meta_is_current
