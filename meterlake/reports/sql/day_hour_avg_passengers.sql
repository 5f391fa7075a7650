WITH usual AS (
    SELECT year, month, pickup_hour, avg(passenger_count) AS mean FROM trips GROUP BY ALL
)
SELECT
    pickup_date,
    pickup_hour,
    count(*) AS trips,
    avg(passenger_count) AS avg_passenger_count,
    any_value(mean) AS month_hour_avg
FROM trips
JOIN usual USING (year, month, pickup_hour)
GROUP BY pickup_date, pickup_hour
