SELECT
    vehicle_code, DATE '2024-02-28' AS exec_date, count(*) AS line_count,
    coalesce(sum(amount) FILTER (expense_ts >= '2024-02-28'), 0)::DECIMAL(22, 2) AS day_amount,
    coalesce(sum(amount) FILTER (month(expense_ts) = 2), 0)::DECIMAL(22, 2) AS month_amount,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS year_amount
FROM (SELECT DISTINCT * FROM bronze_expenses)
WHERE expense_ts >= '2024-01-01' AND expense_ts < '2024-02-29'
GROUP BY vehicle_code
