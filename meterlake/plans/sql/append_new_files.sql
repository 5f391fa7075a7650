SELECT vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM taken_trips
