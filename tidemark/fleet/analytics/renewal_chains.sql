WITH RECURSIVE contracts AS (
    SELECT DISTINCT ON (contract_code) * FROM bronze_contracts
    WHERE contract_code IS NOT NULL
    ORDER BY meta_load_ts DESC, meta_line_id DESC
), chains AS (
    SELECT c.contract_code, c.contract_code AS original_code, 0 AS renewals,
        c.contract_start_date AS original_start_date, coalesce(c.km_limit, 0) AS chain_km_limit
    FROM contracts c ANTI JOIN contracts p ON p.contract_code = c.previous_contract_code
    UNION ALL
    SELECT c.contract_code, original_code, renewals + 1, original_start_date,
        chain_km_limit + coalesce(c.km_limit, 0)
    FROM contracts c JOIN chains p ON p.contract_code = c.previous_contract_code
)
SELECT contract_code, original_code, renewals, original_start_date, chain_km_limit
FROM contracts LEFT JOIN chains USING (contract_code)
