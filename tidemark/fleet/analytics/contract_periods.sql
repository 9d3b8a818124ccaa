WITH contract_rows AS (
    SELECT * FROM bronze_contracts
    WHERE contract_code IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), contracts AS (
    SELECT *, lead(meta_load_ts) OVER (PARTITION BY contract_code ORDER BY meta_load_ts) AS ends
    FROM (SELECT * FROM contract_rows QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY contract_code ORDER BY meta_load_ts))
), vehicle_rows AS (
    SELECT * FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), vehicles AS (
    SELECT *, lead(meta_load_ts) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts) AS ends
    FROM (SELECT * FROM vehicle_rows QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts))
)
SELECT
    contract_code, greatest(c.meta_load_ts, v.meta_load_ts) AS period_from,
    least(c.ends, v.ends) AS period_to,
    vehicle_code, contract_status, monthly_rent, vehicle_status, department_id
FROM contracts c JOIN vehicles v USING (vehicle_code)
WHERE period_to IS NULL OR period_from < period_to
