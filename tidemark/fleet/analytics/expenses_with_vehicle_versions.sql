WITH counted AS (
    SELECT * FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), versions AS (
    SELECT * FROM counted
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts)
)
SELECT e.meta_line_id, e.vehicle_code, expense_ts, amount,
    v.meta_load_ts AS version_from, segment_code, fuel_type, department_id
FROM (SELECT DISTINCT * FROM bronze_expenses) e
ASOF LEFT JOIN versions v ON e.vehicle_code = v.vehicle_code AND expense_ts >= v.meta_load_ts
