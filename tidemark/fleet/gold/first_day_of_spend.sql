SELECT expense_ts::DATE AS expense_date, vehicle_code, category,
    count(*) AS line_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT DISTINCT * FROM bronze_expenses)
WHERE expense_ts::DATE = DATE '2024-02-20'
GROUP BY ALL
