SELECT
    TRY_CAST(vendorid AS INTEGER) AS vendorid,
    passenger_count,
    total_amount,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    trip_distance,
    year(tpep_pickup_datetime)::INTEGER AS year,
    month(tpep_pickup_datetime)::INTEGER AS month
FROM (SELECT * EXCLUDE (trip_distance) FROM tripdata_jan UNION ALL BY NAME FROM tripdata_main)
