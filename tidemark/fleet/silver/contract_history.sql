WITH counted AS (
    SELECT *, date_trunc('day', meta_load_ts)::TIMESTAMP AS starts
    FROM bronze_contracts
    WHERE contract_code IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), versions AS (
    SELECT * FROM counted
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY contract_code ORDER BY meta_load_ts)
)
SELECT
    xxh64([encode(upper(trim(contract_code, ' ')) || '|' || starts)]) AS suk_contract_key,
    contract_code, vehicle_code, contract_type, contract_status, contract_end_date, km_limit,
    monthly_rent, meta_row_hash, meta_load_ts,
    strftime(starts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(lead(starts) OVER w - INTERVAL 1 DAY, TIMESTAMP '9999-12-31'),
        '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    (lead(starts) OVER w IS NULL)::INT AS meta_is_current
FROM versions
WINDOW w AS (PARTITION BY contract_code ORDER BY meta_load_ts)
