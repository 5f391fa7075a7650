SELECT vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM trips
UNION ALL
SELECT vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM text_trips
