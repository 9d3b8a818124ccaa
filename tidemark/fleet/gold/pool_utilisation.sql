WITH days AS (
    SELECT day, max(meta_load_ts) AS meta_load_ts
    FROM generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY) d(day)
    JOIN (SELECT DISTINCT meta_load_ts FROM bronze_pool) ON meta_load_ts::DATE <= day
    GROUP BY ALL
), spans AS (
    SELECT DISTINCT day, vehicle_code, meta_line_id, greatest(booked_from, day) AS starts,
        least(booked_to, day + INTERVAL 1 DAY) AS ends
    FROM days JOIN bronze_pool USING (meta_load_ts)
    WHERE vehicle_code IS NOT NULL AND booked_from < booked_to AND starts < ends
), stretches AS (
    SELECT *, epoch_us(lead(instant) OVER (PARTITION BY day, vehicle_code ORDER BY instant))
        - epoch_us(instant) AS micros
    FROM (SELECT DISTINCT day, vehicle_code, unnest([starts, ends]) AS instant FROM spans)
), covered AS (
    SELECT day, vehicle_code, instant, micros, count(*) AS bookings,
        count(*) FILTER (starts <= instant AND instant < ends) AS in_force
    FROM stretches JOIN spans USING (day, vehicle_code)
    GROUP BY ALL
)
SELECT day::DATE AS usage_date, vehicle_code, max(bookings) AS bookings,
    sum(if(in_force >= 1, micros, 0))::DOUBLE / 3600e6 AS booked_hours,
    sum(if(in_force >= 2, micros, 0))::DOUBLE / 3600e6 AS double_booked_hours,
    max(in_force) AS peak_bookings
FROM covered
GROUP BY ALL
