SELECT * FROM (
    SELECT
        (SELECT count(DISTINCT buk_vehicle_code) FILTER (meta_is_current) FROM dim_vehicle)
            AS vehicles,
        (SELECT count(DISTINCT buk_contract_code) FILTER (meta_is_current) FROM dim_fleet_contract)
            AS contracts
)
WHERE vehicles <= contracts
