WITH history AS (
    SELECT 'dim_vehicle' AS table_name, buk_vehicle_code AS business_key,
        meta_valid_from::DATE AS starts, meta_valid_to::DATE AS ends, meta_is_current
    FROM dim_vehicle
    UNION ALL
    SELECT 'dim_fleet_contract', buk_contract_code,
        meta_valid_from::DATE, meta_valid_to::DATE, meta_is_current
    FROM dim_fleet_contract
), ordered AS (
    SELECT *, max(ends) FILTER (starts <= ends) OVER (
        PARTITION BY table_name, business_key, starts <= ends ORDER BY starts, ends
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM history
    WHERE business_key IS NOT NULL
)
SELECT
    table_name, business_key, count(*) AS versions,
    count(*) FILTER (meta_is_current) AS current_rows,
    count(*) FILTER (ends < starts) AS inverted,
    count(*) FILTER (starts <= reach) AS overlapping,
    count(*) FILTER (starts > reach + 1) AS gaps
FROM ordered
GROUP BY ALL
HAVING current_rows <> 1 OR inverted + overlapping + gaps > 0
