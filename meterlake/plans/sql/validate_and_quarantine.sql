SELECT
    vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month,
    CASE
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
        WHEN year <> 2023 OR month > 5 THEN 'outside_period'
        WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
        WHEN (isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE THEN 'bad_amount'
        WHEN (isfinite(passenger_count) AND passenger_count >= 1) IS NOT TRUE THEN 'bad_passengers'
    END AS reason
FROM trips
