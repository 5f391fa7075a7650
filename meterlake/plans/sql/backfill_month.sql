SELECT vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM current_trips
WHERE year = 2023 AND month = 2
UNION ALL
SELECT vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM trips
WHERE (year = 2023 AND month = 2) IS NOT TRUE
