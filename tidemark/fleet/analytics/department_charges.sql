WITH moves AS (
    SELECT DISTINCT ON (vehicle_code, move_ts) * FROM silver_moves
    WHERE move_ts IS NOT NULL
    ORDER BY move_id DESC
)
SELECT
    date_trunc('month', expense_ts)::DATE AS month_start, department_id, category,
    count(*) AS line_count, count(DISTINCT e.vehicle_code) AS vehicles,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT DISTINCT * FROM bronze_expenses) e
ASOF LEFT JOIN moves m ON e.vehicle_code = m.vehicle_code AND expense_ts >= move_ts
GROUP BY ALL
