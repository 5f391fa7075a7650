WITH files(source_file, column_count) AS (
    VALUES
        ('tripdata_jan.parquet', 20),
        ('tripdata_main.parquet', 20),
        ('tripdata_later.parquet', 20),
        ('tripdata_text.parquet', 7)
), pickups(holder, pickup) AS (
    SELECT 'tripdata_jan.parquet', tpep_pickup_datetime FROM tripdata_jan
    UNION ALL
    SELECT 'tripdata_main.parquet', tpep_pickup_datetime FROM tripdata_main
    UNION ALL
    SELECT 'tripdata_later.parquet', tpep_pickup_datetime FROM tripdata_later
    UNION ALL
    SELECT 'tripdata_text.parquet', pickup_datetime FROM text_trips
)
SELECT
    source_file,
    column_count,
    count(holder) AS row_count,
    min(pickup) AS first_pickup,
    max(pickup) AS last_pickup
FROM files
LEFT JOIN pickups ON holder = source_file
GROUP BY ALL
