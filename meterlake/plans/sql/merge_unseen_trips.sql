-- Number the copies of a trip within the first load and within each later delivery.
WITH numbered AS (
    SELECT DISTINCT
        vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month,
        row_number() OVER (
            PARTITION BY
                vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
                CASE WHEN NOT in_first_load THEN delivery_id END
        ) AS copy
    FROM delivered_trips
)
SELECT * EXCLUDE (copy) FROM numbered
