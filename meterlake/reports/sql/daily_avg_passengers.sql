SELECT pickup_date, avg(passenger_count) AS avg_passenger_count
FROM trips
GROUP BY pickup_date
