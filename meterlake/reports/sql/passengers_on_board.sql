SELECT
    instant,
    count(pickup_datetime) AS trips_under_way,
    coalesce(sum(passenger_count) FILTER (isfinite(passenger_count)), 0) AS passengers
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 15 MINUTE) AS grid(instant)
LEFT JOIN trips ON pickup_datetime <= instant AND dropoff_datetime > instant
GROUP BY instant
