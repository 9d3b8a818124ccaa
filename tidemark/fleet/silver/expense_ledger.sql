WITH stamped AS (
    SELECT *, if(meta_load_ts < TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-01',
        TIMESTAMP '2024-03-01') AS meta_exec_date
    FROM bronze_expenses
)
SELECT
    xxh64([le64(meta_line_id), encode(vehicle_code), le64(supplier_id), le64(epoch_us(expense_ts)),
        encode(category), le64((litres * 100)::BIGINT), le64((amount * 100)::BIGINT),
        le64(epoch_us(meta_load_ts)), le64(epoch_us(meta_exec_date)), le32(1)]) AS suk_expense_key,
    meta_line_id, vehicle_code, supplier_id, expense_ts, category, litres, amount AS amount_eur,
    meta_load_ts, meta_exec_date, 1 AS meta_is_current
FROM stamped
