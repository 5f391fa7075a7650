SELECT
    pickup_hour,
    count(*) AS trips,
    avg(duration_seconds / 60) AS avg_minutes,
    quantile_cont(duration_seconds / 60, 0.5) AS p50_minutes,
    quantile_cont(duration_seconds / 60, 0.9) AS p90_minutes,
    quantile_cont(duration_seconds / 60, 0.99) AS p99_minutes
FROM trips
WHERE duration_seconds >= 0
GROUP BY pickup_hour
