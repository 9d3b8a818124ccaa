WITH shared AS (
    SELECT upper(trim(concat_ws(',', vehicle_code, reading_date), ' ')) AS key_text,
        count(DISTINCT [vehicle_code, reading_date::VARCHAR]) AS natural_keys,
        count(*) AS row_count
    FROM bronze_odometer
    GROUP BY ALL
    HAVING natural_keys > 1
)
SELECT key_text, xxh64([encode(key_text)]) AS suk_reading_key, natural_keys, row_count FROM shared
