WITH versions AS (
    SELECT 'dim_vehicle' AS table_name, buk_vehicle_code AS business_key, suk_vehicle_key,
        meta_valid_from::DATE AS starts, meta_valid_to::DATE AS ends, meta_is_current AS flag
    FROM dim_vehicle
    UNION ALL
    SELECT 'dim_fleet_contract', buk_contract_code, suk_vehicle_key,
        meta_valid_from::DATE, meta_valid_to::DATE, meta_is_current
    FROM dim_fleet_contract
), survivors AS (
    SELECT * FROM versions
    WHERE business_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, business_key, starts
        ORDER BY ends DESC, suk_vehicle_key DESC NULLS LAST, flag DESC) = 1
), chained AS (
    SELECT *, lead(starts) OVER (PARTITION BY table_name, business_key ORDER BY starts) AS next
    FROM survivors
)
SELECT table_name, business_key, suk_vehicle_key, starts AS valid_from_date,
    coalesce(next - 1, greatest(starts, ends)) AS valid_to_date, next IS NULL AS meta_is_current,
    valid_to_date <> ends OR meta_is_current <> flag AS repaired
FROM chained
