SELECT
    vendorid,
    lag(pickup_datetime) OVER (PARTITION BY vendorid ORDER BY pickup_datetime) AS gap_start,
    pickup_datetime AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM period_trips
WHERE vendorid IS NOT NULL
QUALIFY gap_seconds > 3600
