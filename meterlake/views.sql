WITH raw_trips AS NOT MATERIALIZED (
    SELECT *, true AS in_first_load FROM tripdata_jan
    UNION ALL BY NAME
    SELECT *, true AS in_first_load FROM tripdata_main
    UNION ALL BY NAME
    SELECT *, false AS in_first_load FROM tripdata_later
),
delivered_trips AS NOT MATERIALIZED (
    SELECT
        * REPLACE (TRY_CAST(vendorid AS INTEGER) AS vendorid),
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        year(tpep_pickup_datetime)::INTEGER AS year,
        month(tpep_pickup_datetime)::INTEGER AS month,
        hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
        tpep_pickup_datetime::DATE AS pickup_date,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration_seconds
    FROM raw_trips
),
trips AS NOT MATERIALIZED (
    SELECT * FROM delivered_trips WHERE in_first_load
),
period_trips AS NOT MATERIALIZED (
    SELECT * FROM trips WHERE year = 2023 AND month BETWEEN 1 AND 5
),
measures AS NOT MATERIALIZED (
    SELECT year, month, column_name, CASE WHEN isfinite(value) THEN value END AS value
    FROM trips
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (passenger_count, total_amount, duration_seconds)
    )
),
measure_names AS (
    SELECT unnest(['passenger_count', 'total_amount', 'duration_seconds']) AS column_name
),
editions AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY file_name ORDER BY landed_at, delivery_id) = 1 AS is_first,
        row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1
            AS is_current
    FROM deliveries
    WHERE is_complete AND ends_with(file_name, '.parquet') AND NOT contains(file_name, '/')
),
taken_trips AS NOT MATERIALIZED (
    SELECT * FROM delivered_trips
    WHERE delivery_id IN (SELECT delivery_id FROM editions WHERE is_first)
),
current_trips AS NOT MATERIALIZED (
    SELECT * FROM delivered_trips
    WHERE delivery_id IN (SELECT delivery_id FROM editions WHERE is_current)
),
text_values AS NOT MATERIALIZED (
    SELECT
        tripdata_text AS raw,
        TRY_CAST(regexp_extract(vendorid, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS vendor,
        [
            TRY_CAST(
                regexp_extract(t, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
                AS DOUBLE
            )
            FOR t IN [passenger_count, total_amount]
        ] AS numbers,
        [
            CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                    AND t >= '0001'
                THEN TRY_CAST(t AS TIMESTAMP)
            END
            FOR t IN [tpep_pickup_datetime, tpep_dropoff_datetime]
        ] AS times
    FROM tripdata_text
),
text_trips AS NOT MATERIALIZED (
    SELECT
        raw,
        raw.delivery_id AS delivery_id,
        vendor AS vendorid,
        CASE WHEN isfinite(numbers[1]) THEN numbers[1] END AS passenger_count,
        CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS total_amount,
        times[1] AS pickup_datetime,
        times[2] AS dropoff_datetime,
        year(times[1])::INTEGER AS year,
        month(times[1])::INTEGER AS month
    FROM text_values
)
