WITH delivered AS (
    -- A snapshot's row without a hash still shows that its key is present, so it is usable.
    SELECT 'bronze_vehicles' AS feed, meta_load_ts, meta_line_id, vehicle_code AS key, true AS usable
    FROM bronze_vehicles
    UNION ALL
    SELECT 'bronze_departments', meta_load_ts, meta_line_id, department_id::VARCHAR, true
    FROM bronze_departments
    UNION ALL
    SELECT 'bronze_contracts', meta_load_ts, meta_line_id, contract_code, meta_row_hash IS NOT NULL
    FROM bronze_contracts
    UNION ALL
    SELECT 'bronze_odometer', meta_load_ts, meta_line_id, vehicle_code || reading_date,
        meta_row_hash IS NOT NULL
    FROM bronze_odometer
), judged AS (
    SELECT *, CASE
        WHEN key IS NULL THEN 'null_key'
        WHEN NOT usable THEN 'null_hash'
        WHEN rank() OVER w > 1 THEN 'outranked'
        WHEN row_number() OVER w > 1 THEN 'copy' END AS reason
    FROM delivered
    WINDOW w AS (PARTITION BY feed, meta_load_ts, key, usable ORDER BY meta_line_id DESC)
)
SELECT feed, meta_load_ts, reason,
    count(DISTINCT meta_line_id) AS line_count, count(*) AS rejected_rows
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
