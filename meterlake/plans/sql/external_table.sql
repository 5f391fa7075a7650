SELECT
    year,
    month,
    count(*) AS trips,
    count(vendorid) AS with_vendorid,
    count(passenger_count) AS with_passenger_count,
    count(total_amount) AS with_total_amount,
    count(pickup_datetime) AS with_pickup_datetime,
    count(dropoff_datetime) AS with_dropoff_datetime
FROM trips
GROUP BY year, month
