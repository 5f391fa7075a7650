SELECT
    file_name AS source_file,
    vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM (FROM delivered_trips UNION ALL BY NAME FROM text_trips)
JOIN editions USING (delivery_id)
WHERE is_first
