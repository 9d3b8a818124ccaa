SELECT
    suk_vehicle_key, license_plate, buk_segment_key,
    avg(nm_fuel_l / nm_actual_km) AS av_consumption_lit_km,
    avg(av_consumption_lit_km) OVER (PARTITION BY buk_segment_key) AS segment_mean,
    stddev_samp(av_consumption_lit_km) OVER (PARTITION BY buk_segment_key) AS segment_deviation,
    segment_mean + 3 * segment_deviation AS upper_limit
FROM fact_vehicle_daily_snapshot JOIN dim_vehicle USING (suk_vehicle_key)
WHERE flg_is_active_vehicle = 1 AND meta_is_current AND nm_actual_km <> 0
    AND buk_segment_key IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY av_consumption_lit_km > upper_limit
