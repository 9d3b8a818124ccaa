WITH in_time AS (
    SELECT * FROM bronze_odometer
    QUALIFY coalesce(meta_arrival_ts <= min(meta_arrival_ts) OVER (
        ORDER BY meta_load_ts GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), true)
), counted AS (
    SELECT * FROM (SELECT 'loaded' AS way, * FROM in_time
        UNION ALL SELECT 'rebuilt', * FROM bronze_odometer)
    WHERE vehicle_code IS NOT NULL AND reading_date IS NOT NULL AND meta_row_hash IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY way, vehicle_code, reading_date, meta_load_ts ORDER BY meta_line_id DESC) = 1
), held AS (
    SELECT DISTINCT ON (way, vehicle_code, reading_date) * FROM counted
    QUALIFY meta_row_hash IS DISTINCT FROM
        lag(meta_row_hash) OVER (PARTITION BY way, vehicle_code, reading_date ORDER BY meta_load_ts)
    ORDER BY meta_load_ts DESC
)
SELECT vehicle_code, reading_date, if(l.way IS NULL, 'missing', 'different') AS problem,
    l.odometer_km AS loaded_km, r.odometer_km AS rebuilt_km
FROM (SELECT * FROM held WHERE way = 'rebuilt') r
LEFT JOIN (SELECT * FROM held WHERE way = 'loaded') l USING (vehicle_code, reading_date)
WHERE l.way IS NULL OR l.odometer_km IS DISTINCT FROM r.odometer_km
    OR l.reading_source IS DISTINCT FROM r.reading_source
