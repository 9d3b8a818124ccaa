SELECT
    suk_vehicle_key, license_plate, buk_segment_key,
    avg(nm_fuel_l / nm_actual_km) AS av_consumption_lit_km,
    stddev_samp(av_consumption_lit_km) OVER (PARTITION BY buk_segment_key) AS desvio_padrao_segment,
    3 * desvio_padrao_segment AS limite_superior
FROM fact_vehicle_daily_snapshot JOIN dim_vehicle USING (suk_vehicle_key)
WHERE flg_is_active_vehicle = 1 AND meta_is_current AND nm_actual_km <> 0
    AND buk_segment_key IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY av_consumption_lit_km > limite_superior
