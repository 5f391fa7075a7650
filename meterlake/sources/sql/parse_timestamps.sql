SELECT
    delivery_id,
    raw.tpep_pickup_datetime AS pickup_text,
    raw.tpep_dropoff_datetime AS dropoff_text,
    pickup_datetime,
    dropoff_datetime,
    year,
    month,
    hour(pickup_datetime)::INTEGER AS pickup_hour
FROM text_trips
