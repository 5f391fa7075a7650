SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
FROM raw_trips
WHERE in_first_load
