WITH vehicle_rows AS (
    SELECT * FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), vehicles AS (
    SELECT DISTINCT ON (vehicle_code) * FROM vehicle_rows
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY vehicle_code ORDER BY meta_load_ts)
    ORDER BY meta_load_ts DESC
), contract_rows AS (
    SELECT * FROM bronze_contracts
    WHERE contract_code IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), contracts AS (
    SELECT DISTINCT ON (contract_code) * FROM contract_rows
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY contract_code ORDER BY meta_load_ts)
    ORDER BY meta_load_ts DESC
)
SELECT
    segment_code, fuel_type, count(*) AS contracts, count(DISTINCT v.vehicle_code) AS vehicles,
    coalesce(sum(monthly_rent) FILTER (contract_status = 'Activo'), 0)::DECIMAL(22, 2) AS active_rent,
    count(*) FILTER (contract_type = 'Alug. Operacional' AND fuel_type IS NOT NULL
        AND km_limit > if(fuel_type = 'Elétrico', 180000, 2400000)) AS km_limit_violations
FROM contracts c LEFT JOIN vehicles v ON v.vehicle_code = c.vehicle_code
GROUP BY ALL
