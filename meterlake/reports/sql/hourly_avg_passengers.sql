SELECT pickup_hour, avg(passenger_count) AS avg_passenger_count
FROM trips
GROUP BY pickup_hour
ORDER BY pickup_hour NULLS FIRST
