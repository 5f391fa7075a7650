SELECT
    delivery_id,
    raw.vendorid AS vendorid,
    raw.passenger_count AS passenger_count,
    raw.total_amount AS total_amount,
    raw.tpep_pickup_datetime AS tpep_pickup_datetime,
    raw.tpep_dropoff_datetime AS tpep_dropoff_datetime,
    CASE
        WHEN raw.vendorid IS NOT NULL AND t.vendorid IS NULL THEN 'vendorid'
        WHEN raw.passenger_count IS NOT NULL AND t.passenger_count IS NULL THEN 'passenger_count'
        WHEN raw.total_amount IS NOT NULL AND t.total_amount IS NULL THEN 'total_amount'
        WHEN raw.tpep_pickup_datetime IS NOT NULL AND t.pickup_datetime IS NULL
            THEN 'tpep_pickup_datetime'
        WHEN raw.tpep_dropoff_datetime IS NOT NULL AND t.dropoff_datetime IS NULL
            THEN 'tpep_dropoff_datetime'
    END AS failed_column
FROM text_trips AS t
WHERE failed_column IS NOT NULL
