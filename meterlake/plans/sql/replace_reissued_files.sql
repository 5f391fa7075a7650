SELECT
    delivery_id,
    vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM current_trips
