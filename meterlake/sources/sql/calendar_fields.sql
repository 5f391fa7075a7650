SELECT pickup_datetime, year, month, pickup_hour FROM trips
