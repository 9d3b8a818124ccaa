WITH lines AS (
    SELECT *, count(*) AS copies FROM bronze_odometer GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN vehicle_code IS NULL OR reading_date IS NULL THEN 'null_key'
        WHEN meta_row_hash IS NULL THEN 'null_hash'
        WHEN meta_line_id < max(meta_line_id) FILTER (meta_row_hash IS NOT NULL)
            OVER (PARTITION BY vehicle_code, reading_date, meta_load_ts) THEN 'outranked'
        WHEN copies > 1 THEN 'copy' END AS reason
    FROM lines
)
SELECT meta_line_id, vehicle_code, reading_date, meta_load_ts, reason,
    copies - (reason = 'copy')::INT AS rejected_rows
FROM judged
WHERE reason IS NOT NULL
