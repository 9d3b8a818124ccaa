WITH RECURSIVE marks AS (
    SELECT vehicle_code, 'plate' AS kind, license_plate AS mark FROM bronze_vehicles
    UNION SELECT vehicle_code, 'chassis', chassis_no FROM bronze_vehicles
), links AS (
    SELECT DISTINCT a.vehicle_code AS one, b.vehicle_code AS other
    FROM marks a JOIN marks b USING (kind, mark)
    WHERE trim(mark, ' ') <> '' AND a.vehicle_code <> b.vehicle_code
), reached AS (
    SELECT vehicle_code, vehicle_code AS member FROM marks WHERE vehicle_code IS NOT NULL
    UNION
    SELECT vehicle_code, other FROM reached JOIN links ON one = member
)
SELECT vehicle_code, min(member) AS identity_code, count(DISTINCT member) AS group_size
FROM reached
GROUP BY ALL
