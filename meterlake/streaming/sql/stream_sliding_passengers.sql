WITH windowed AS (
    SELECT
        passenger_count,
        time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM trips
    WHERE pickup_datetime IS NOT NULL
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS trips,
    avg(passenger_count) AS avg_passenger_count
FROM windowed
GROUP BY window_start
