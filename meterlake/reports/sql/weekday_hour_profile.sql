WITH weekdays AS (
    SELECT isodow(day)::INTEGER AS weekday, count(*) AS days, unnest(range(24))::INTEGER AS hour
    FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY) AS calendar(day)
    GROUP BY weekday
)
SELECT
    weekday,
    hour AS pickup_hour,
    count(pickup_datetime) AS trips,
    count(pickup_datetime) / days AS trips_per_day,
    avg(passenger_count) FILTER (isfinite(passenger_count)) AS avg_passenger_count,
    avg(total_amount) FILTER (isfinite(total_amount)) AS avg_total_amount
FROM weekdays
LEFT JOIN period_trips ON isodow(pickup_datetime) = weekday AND period_trips.pickup_hour = hour
GROUP BY weekday, hour, days
