SELECT
    TRY_CAST(vendorid AS INTEGER) AS vendorid,
    passenger_count::DOUBLE AS passenger_count,
    total_amount,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    year(tpep_pickup_datetime)::INTEGER AS year,
    month(tpep_pickup_datetime)::INTEGER AS month
FROM tripdata_main
