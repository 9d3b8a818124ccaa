WITH split AS (
    SELECT list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM segment_csv
    WHERE line_no > (SELECT min(line_no) FROM segment_csv) AND line_text <> ''
)
SELECT
    f[1] AS segment_code, f[2] AS segment_name,
    try_cast(f[3] AS DECIMAL(6, 2)) AS litres_per_100km,
    try_cast(f[4] AS DATE) AS valid_since
FROM split
WHERE len(f) = 4
    AND (f[3] IS NULL OR f[3] ~ '[-+.0-9]+' AND litres_per_100km IS NOT NULL)
    AND (f[4] IS NULL OR f[4] = valid_since::VARCHAR)
