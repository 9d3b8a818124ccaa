WITH RECURSIVE departments AS (
    SELECT DISTINCT ON (department_id) department_id, parent_department_id FROM bronze_departments
    WHERE department_id IS NOT NULL
        AND meta_load_ts = (SELECT max(meta_load_ts) FROM bronze_departments)
    ORDER BY meta_line_id DESC
), vehicles AS (
    SELECT DISTINCT ON (vehicle_code) vehicle_code, department_id FROM bronze_vehicles
    WHERE vehicle_code IS NOT NULL AND meta_load_ts = (SELECT max(meta_load_ts) FROM bronze_vehicles)
    ORDER BY meta_line_id DESC
), paths AS (
    SELECT d.department_id, [d.department_id] AS path
    FROM departments d ANTI JOIN departments p ON p.department_id = d.parent_department_id
    UNION ALL
    SELECT d.department_id, list_append(path, d.department_id)
    FROM departments d JOIN paths p ON p.department_id = d.parent_department_id
), under AS (
    SELECT unnest(path) AS department_id FROM vehicles JOIN paths USING (department_id)
)
SELECT
    d.department_id, path[1] AS root_id, (len(path) - 1)::INT AS depth,
    (SELECT count(*) FROM vehicles v WHERE v.department_id = d.department_id) AS own_vehicles,
    if(path IS NULL, NULL, (SELECT count(*) FROM under u WHERE u.department_id = d.department_id))
        AS total_vehicles
FROM departments d LEFT JOIN paths p ON p.department_id = d.department_id
