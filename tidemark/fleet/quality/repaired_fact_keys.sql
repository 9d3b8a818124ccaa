WITH owners AS (
    SELECT suk_vehicle_key, min(buk_vehicle_code) AS buk_vehicle_code
    FROM dim_vehicle WHERE buk_vehicle_code IS NOT NULL GROUP BY ALL
)
SELECT
    o.buk_vehicle_code, snapshot_date, f.suk_vehicle_key AS old_key,
    (SELECT d.suk_vehicle_key FROM dim_vehicle d
        WHERE d.buk_vehicle_code = o.buk_vehicle_code
            AND snapshot_date BETWEEN meta_valid_from::DATE AND meta_valid_to::DATE
        ORDER BY meta_valid_from DESC, d.suk_vehicle_key DESC LIMIT 1) AS new_key
FROM fact_vehicle_daily_snapshot f JOIN owners o USING (suk_vehicle_key)
WHERE NOT EXISTS (
    SELECT 1 FROM dim_vehicle d
    WHERE d.suk_vehicle_key = f.suk_vehicle_key
        AND snapshot_date BETWEEN meta_valid_from::DATE AND meta_valid_to::DATE)
