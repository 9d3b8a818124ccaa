SELECT
    meta_line_id, upper(trim(vehicle_code, ' ')) AS asset_code, category,
    (amount * 100)::BIGINT AS amount_cents, meta_load_ts AS batch_ts,
    TIMESTAMP '2024-03-01' AS meta_exec_date,
    strftime(meta_load_ts, '%Y-%m-%d 00:00:00.000') AS meta_valid_from,
    '9999-12-31 00:00:00.000' AS meta_valid_to,
    1 AS meta_is_current
FROM bronze_expenses
