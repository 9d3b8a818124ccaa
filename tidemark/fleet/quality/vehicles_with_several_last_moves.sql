SELECT DISTINCT vehicle_code, count(*) OVER (PARTITION BY vehicle_code) AS dup
FROM silver_moves
WHERE meta_is_last_move = 'Y'
QUALIFY dup >= 2
