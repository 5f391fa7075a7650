SELECT
    vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
    count(*) AS copies,
    count(DISTINCT delivery_id) AS files,
    min(delivery_id) AS lowest_delivery_id
FROM trips
GROUP BY ALL
HAVING copies > 1
