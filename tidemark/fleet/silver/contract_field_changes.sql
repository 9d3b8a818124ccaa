WITH counted AS (
    SELECT * FROM bronze_contracts
    WHERE contract_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), fields AS (
    SELECT
        contract_code, meta_load_ts,
        unnest(['vehicle_code', 'contract_type', 'contract_status', 'contract_end_date', 'km_limit',
            'monthly_rent']) AS column_name,
        unnest([vehicle_code, contract_type, contract_status, contract_end_date::VARCHAR,
            km_limit::VARCHAR, monthly_rent::VARCHAR]) AS new_value
    FROM counted
)
SELECT
    contract_code, meta_load_ts, column_name, lag(new_value) OVER w AS old_value, new_value,
    lag(meta_load_ts) OVER w AS previous_load_ts
FROM fields
WINDOW w AS (PARTITION BY contract_code, column_name ORDER BY meta_load_ts)
QUALIFY previous_load_ts IS NOT NULL AND old_value IS DISTINCT FROM new_value
