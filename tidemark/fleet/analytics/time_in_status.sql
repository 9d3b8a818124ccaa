WITH snapshots AS (
    SELECT meta_load_ts, lag(meta_load_ts) OVER w AS before, lead(meta_load_ts) OVER w AS after
    FROM (SELECT DISTINCT meta_load_ts FROM bronze_vehicles)
    WINDOW w AS (ORDER BY meta_load_ts)
), counted AS (
    SELECT * FROM bronze_vehicles JOIN snapshots USING (meta_load_ts)
    WHERE vehicle_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_code, meta_load_ts ORDER BY meta_line_id DESC) = 1
), numbered AS (
    SELECT c.*, count(*) FILTER (p.vehicle_code IS NULL)
        OVER (PARTITION BY c.vehicle_code ORDER BY c.meta_load_ts) AS spell
    FROM counted c
    LEFT JOIN counted p ON p.vehicle_code = c.vehicle_code AND p.meta_load_ts = c.before
        AND p.vehicle_status IS NOT DISTINCT FROM c.vehicle_status
), spells AS (
    SELECT vehicle_code, vehicle_status, bool_or(after IS NULL) AS ongoing,
        sum(epoch_us(coalesce(after, meta_load_ts)) - epoch_us(meta_load_ts)) / 3.6e9 AS hours
    FROM numbered GROUP BY vehicle_code, vehicle_status, spell
)
SELECT vehicle_code, vehicle_status, count(*) AS spells,
    sum(hours) AS total_hours, max(hours) AS longest_hours, bool_or(ongoing) AS ongoing
FROM spells
GROUP BY ALL
