WITH due AS (
    SELECT *
    FROM generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-03-01', INTERVAL 1 DAY) d(as_of_ts)
    JOIN bronze_contracts ON meta_load_ts <= as_of_ts
    WHERE contract_code IS NOT NULL
), truth AS (
    SELECT DISTINCT ON (as_of_ts, contract_code) * FROM due
    ORDER BY meta_load_ts DESC, meta_line_id DESC
), knowledge AS (
    SELECT DISTINCT ON (as_of_ts, contract_code) * FROM due
    WHERE meta_arrival_ts <= as_of_ts
    ORDER BY meta_load_ts DESC, meta_line_id DESC
)
SELECT
    as_of_ts, contract_code,
    k.meta_line_id AS known_line_id, k.contract_status AS known_status, k.monthly_rent AS known_rent,
    t.meta_line_id AS true_line_id, t.contract_status AS true_status, t.monthly_rent AS true_rent
FROM truth t LEFT JOIN knowledge k USING (as_of_ts, contract_code)
WHERE k.meta_line_id IS DISTINCT FROM t.meta_line_id
