WITH snapshots AS (
    SELECT meta_load_ts, row_number() OVER (ORDER BY meta_load_ts) AS position
    FROM (SELECT DISTINCT meta_load_ts FROM bronze_vehicles)
), counted AS (
    SELECT * FROM bronze_vehicles JOIN snapshots USING (meta_load_ts)
    WHERE vehicle_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), compared AS (
    SELECT
        s.meta_load_ts,
        coalesce(n.vehicle_code, o.vehicle_code) AS vehicle_code,
        CASE WHEN o.position IS NULL THEN 'insert' WHEN n.position IS NULL THEN 'delete'
            ELSE 'update' END AS operation,
        CASE WHEN operation = 'update' THEN concat_ws(',',
            if(o.license_plate IS DISTINCT FROM n.license_plate, 'license_plate', NULL),
            if(o.chassis_no IS DISTINCT FROM n.chassis_no, 'chassis_no', NULL),
            if(o.segment_code IS DISTINCT FROM n.segment_code, 'segment_code', NULL),
            if(o.fuel_type IS DISTINCT FROM n.fuel_type, 'fuel_type', NULL),
            if(o.vehicle_status IS DISTINCT FROM n.vehicle_status, 'vehicle_status', NULL),
            if(o.department_id IS DISTINCT FROM n.department_id, 'department_id', NULL),
            if(o.notes IS DISTINCT FROM n.notes, 'notes', NULL)) END AS changed_columns,
        if(operation = 'delete', o.license_plate, n.license_plate) AS license_plate,
        if(operation = 'delete', o.vehicle_status, n.vehicle_status) AS vehicle_status,
        if(operation = 'delete', o.department_id, n.department_id) AS department_id
    FROM counted o
    FULL JOIN counted n ON n.vehicle_code = o.vehicle_code AND n.position = o.position + 1
    JOIN snapshots s ON s.position = coalesce(n.position, o.position + 1)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
