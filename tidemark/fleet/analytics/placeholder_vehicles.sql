WITH listings AS (
    SELECT vehicle_code, min(meta_load_ts) AS listed_at FROM bronze_vehicles GROUP BY ALL
)
SELECT
    vehicle_code, if(listed_at IS NULL, 'inferred', 'resolved') AS member_state,
    min(expense_ts) AS first_expense_ts, listed_at,
    count(*) AS line_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT DISTINCT * FROM bronze_expenses) LEFT JOIN listings USING (vehicle_code)
WHERE vehicle_code IS NOT NULL AND expense_ts < coalesce(listed_at, 'infinity')
GROUP BY ALL
