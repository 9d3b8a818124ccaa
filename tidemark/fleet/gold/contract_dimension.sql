WITH vehicle_days AS (
    SELECT vehicle_code, date_trunc('day', meta_load_ts)::TIMESTAMP AS since,
        [license_plate, segment_code, fuel_type] AS content
    FROM bronze_vehicles
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_code, since ORDER BY meta_load_ts DESC, meta_line_id DESC) = 1
), vehicles AS (
    SELECT * FROM vehicle_days
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY vehicle_code ORDER BY since)
), contract_days AS (
    SELECT *, date_trunc('day', meta_load_ts)::TIMESTAMP AS starts,
        [vehicle_code, contract_type, contract_status, contract_end_date::VARCHAR, km_limit::VARCHAR]
            AS content
    FROM bronze_contracts
    WHERE contract_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY contract_code, starts ORDER BY meta_load_ts DESC, meta_line_id DESC) = 1
), changes AS (
    SELECT * FROM contract_days
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY contract_code ORDER BY starts)
), contracts AS (
    SELECT *, coalesce(lead(starts) OVER (PARTITION BY contract_code ORDER BY starts)
        - INTERVAL 1 DAY, TIMESTAMP '9999-12-31') AS ends
    FROM changes
)
SELECT
    contract_code AS buk_contract_code,
    if(since IS NULL, NULL, xxh64([encode(upper(trim(v.vehicle_code, ' ')) || '|' || since)]))
        AS suk_vehicle_key,
    contract_type, contract_status, contract_end_date, km_limit,
    strftime(starts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(ends, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    year(ends) = 9999 AS meta_is_current
FROM contracts c
ASOF LEFT JOIN vehicles v ON c.vehicle_code = v.vehicle_code AND ends >= since
