SELECT
    year,
    month,
    count(*) FILTER (pickup_datetime < TIMESTAMP '2023-05-01') AS trips_before,
    count(*) AS trips_after
FROM trips
GROUP BY year, month
