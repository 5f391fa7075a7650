WITH outcomes AS (
    SELECT
        delivery_id,
        unnest([
            'vendorid', 'passenger_count', 'total_amount',
            'tpep_pickup_datetime', 'tpep_dropoff_datetime'
        ]) AS column_name,
        unnest([
            raw.vendorid, raw.passenger_count, raw.total_amount,
            raw.tpep_pickup_datetime, raw.tpep_dropoff_datetime
        ]) AS text,
        unnest([
            vendorid IS NULL, passenger_count IS NULL, total_amount IS NULL,
            pickup_datetime IS NULL, dropoff_datetime IS NULL
        ]) AS gives_null
    FROM text_trips
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_id, column_name, text) AS n FROM outcomes
)
SELECT
    delivery_id,
    column_name,
    count(*) FILTER (text IS NULL) AS null_values,
    count(*) FILTER (NOT gives_null) AS converted_values,
    count(text) FILTER (gives_null) AS lost_values,
    first(text ORDER BY n DESC, text) FILTER (gives_null AND text IS NOT NULL) AS commonest_lost
FROM counted
GROUP BY delivery_id, column_name
