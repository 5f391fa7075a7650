WITH sizes AS (
    SELECT
        month,
        CASE WHEN isfinite(passenger_count) THEN passenger_count END AS size,
        count(*) AS n,
        avg(total_amount) FILTER (isfinite(total_amount)) AS amount
    FROM period_trips
    GROUP BY ALL
)
SELECT
    month,
    size AS passenger_count,
    n AS trips,
    n / sum(n) OVER (PARTITION BY month) AS share,
    amount AS avg_total_amount,
    CASE WHEN size > 0 THEN amount / size END AS avg_amount_per_passenger
FROM sizes
