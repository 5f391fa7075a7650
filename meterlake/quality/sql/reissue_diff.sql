SELECT
    file_name,
    vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
    count(*) FILTER (is_first) AS old_copies,
    count(*) FILTER (is_current) AS new_copies
FROM delivered_trips
JOIN editions USING (delivery_id)
GROUP BY ALL
HAVING old_copies <> new_copies
