WITH judged AS (
    SELECT
        *,
        dropoff_datetime >= pickup_datetime
            AND isfinite(total_amount) AND total_amount >= 0
            AND isfinite(passenger_count) AND passenger_count >= 1
            AND row_number() OVER alike = 1 AS is_clean
    FROM period_trips
    WINDOW alike AS (
        PARTITION BY vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime
    )
)
SELECT
    year,
    month,
    count(*) AS trips,
    avg(total_amount) FILTER (isfinite(total_amount)) AS avg_total_amount,
    count(*) FILTER (is_clean) AS clean_trips,
    avg(total_amount) FILTER (is_clean) AS clean_avg_total_amount
FROM judged
GROUP BY year, month
