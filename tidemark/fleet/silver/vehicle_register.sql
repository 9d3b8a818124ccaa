WITH lines AS (
    SELECT DISTINCT meta_line_id, vehicle_code, license_plate, fuel_type, vehicle_status,
        department_id, meta_row_hash, meta_load_ts
    FROM bronze_vehicles
    QUALIFY vehicle_code IS NULL
        OR meta_line_id = max(meta_line_id) OVER (PARTITION BY vehicle_code, meta_load_ts)
), opening AS (
    SELECT *, TIMESTAMP '2024-01-02' AS meta_exec_date
    FROM lines WHERE meta_load_ts = (SELECT min(meta_load_ts) FROM lines)
), written AS (
    SELECT n.*, TIMESTAMP '2024-03-01' AS meta_exec_date
    FROM lines n LEFT JOIN opening o ON o.vehicle_code = n.vehicle_code
    WHERE n.meta_load_ts = (SELECT max(meta_load_ts) FROM lines)
        AND (o.vehicle_code IS NULL OR o.meta_row_hash <> n.meta_row_hash)
)
SELECT * FROM opening ANTI JOIN written USING (vehicle_code)
UNION ALL
SELECT * FROM written
