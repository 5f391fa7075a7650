SELECT
    year,
    month,
    count(*) AS trips,
    avg(total_amount) AS avg_total_amount,
    avg(passenger_count) AS avg_passenger_count
FROM taken_trips
WHERE year = 2023 AND month BETWEEN 1 AND 5
GROUP BY year, month
