WITH listings AS (
    SELECT
        {'vehicle_code': vehicle_code, 'driver_id': driver_id, 'booked_from': booked_from,
            'booked_to': booked_to, 'purpose': purpose, 'booking_state': booking_state} AS content,
        meta_load_ts,
        count(DISTINCT meta_line_id) AS multiplicity,
        dense_rank() OVER (ORDER BY meta_load_ts) AS position
    FROM bronze_pool
    GROUP BY content, meta_load_ts
), marked AS (
    SELECT *, lag([position + 1, multiplicity]) OVER (PARTITION BY content ORDER BY position)
        IS DISTINCT FROM [position, multiplicity] AS starts
    FROM listings
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY content ORDER BY position) AS span FROM marked
), spans AS (
    SELECT content, min(meta_load_ts) AS first_load_ts, max(meta_load_ts) AS last_load_ts,
        count(*) AS snapshots, multiplicity
    FROM numbered GROUP BY content, span, multiplicity
)
SELECT unnest(content), first_load_ts, last_load_ts, snapshots, multiplicity FROM spans
