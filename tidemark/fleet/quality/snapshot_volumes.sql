WITH lines AS (
    SELECT 'bronze_vehicles' AS feed, meta_load_ts, meta_line_id FROM bronze_vehicles
    UNION SELECT 'bronze_pool', meta_load_ts, meta_line_id FROM bronze_pool
    UNION SELECT 'bronze_departments', meta_load_ts, meta_line_id FROM bronze_departments
)
SELECT
    feed, meta_load_ts, count(*) AS line_count,
    median(line_count) OVER (
        PARTITION BY feed ORDER BY meta_load_ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_lines,
    coalesce(5 * line_count < 4 * usual_lines, false) AS suspect
FROM lines
GROUP BY feed, meta_load_ts
