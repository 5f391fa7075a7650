SELECT
    year,
    month,
    count(*) AS trips,
    count(DISTINCT delivery_id) AS files,
    avg(total_amount) AS avg_total_amount,
    avg(passenger_count) AS avg_passenger_count
FROM current_trips
GROUP BY year, month
