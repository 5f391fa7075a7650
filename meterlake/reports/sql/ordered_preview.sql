SELECT
    row_number() OVER (
        ORDER BY
            pickup_datetime,
            dropoff_datetime NULLS FIRST,
            vendorid NULLS FIRST,
            passenger_count NULLS FIRST,
            total_amount NULLS FIRST
    )::INTEGER AS position,
    vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
FROM period_trips
QUALIFY position <= 10
