SELECT count(*) AS num_plates_sub,
    count(*) FILTER (contract_type = 'Alug. Operacional') AS nm_contracts_aov
FROM dim_fleet_contract
WHERE meta_is_current AND contract_status = 'Activo' AND coalesce(year(contract_end_date), 2024) = 2024
HAVING num_plates_sub > nm_contracts_aov
