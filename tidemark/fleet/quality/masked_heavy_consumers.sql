WITH RECURSIVE passes AS (
    SELECT suk_vehicle_key, license_plate, buk_segment_key,
        avg(nm_fuel_l / nm_actual_km) AS av_consumption_lit_km,
        0 AS round_no, 'infinity'::DOUBLE AS upper_limit
    FROM fact_vehicle_daily_snapshot JOIN dim_vehicle USING (suk_vehicle_key)
    WHERE flg_is_active_vehicle = 1 AND meta_is_current AND nm_fuel_l > 0 AND nm_actual_km > 0
        AND buk_segment_key IS NOT NULL
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT suk_vehicle_key, license_plate, buk_segment_key, av_consumption_lit_km, round_no + 1,
        avg(av_consumption_lit_km) OVER (PARTITION BY buk_segment_key)
            + 3 * stddev_samp(av_consumption_lit_km) OVER (PARTITION BY buk_segment_key)
    FROM (SELECT * FROM passes
        QUALIFY round_no = 0 OR bool_or(av_consumption_lit_km > upper_limit) OVER ())
    WHERE av_consumption_lit_km <= upper_limit
)
SELECT * FROM passes WHERE av_consumption_lit_km > upper_limit
