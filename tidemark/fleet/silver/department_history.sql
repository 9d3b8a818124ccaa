WITH counted AS (
    SELECT *, to_json([parent_department_id::VARCHAR, department_name, cost_centre]) AS content
    FROM bronze_departments
    WHERE department_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY department_id, meta_load_ts ORDER BY meta_line_id DESC) = 1
), grid AS (
    SELECT * FROM (SELECT DISTINCT department_id FROM counted),
        (SELECT DISTINCT meta_load_ts FROM bronze_departments)
), states AS (
    SELECT * FROM grid LEFT JOIN counted USING (department_id, meta_load_ts)
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY department_id ORDER BY meta_load_ts)
)
SELECT
    department_id, parent_department_id, department_name, cost_centre, meta_load_ts,
    strftime(meta_load_ts, '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_from,
    strftime(coalesce(lead(meta_load_ts) OVER w - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31'),
        '%Y-%m-%d %H:%M:%S.%g') AS meta_valid_to,
    (lead(content IGNORE NULLS) OVER w IS NULL)::INT AS meta_is_current
FROM states
WINDOW w AS (PARTITION BY department_id ORDER BY meta_load_ts)
QUALIFY content IS NOT NULL
