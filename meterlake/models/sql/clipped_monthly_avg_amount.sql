WITH RECURSIVE clipping(month, n, rounds, amounts) AS (
    SELECT month, count(*), 0, list(total_amount)
    FROM period_trips
    WHERE isfinite(total_amount)
    GROUP BY month
    UNION ALL
    SELECT month, n, rounds + 1, remaining
    FROM (
        SELECT *, [x FOR x IN amounts IF abs(x - mean) <= 4 * spread] AS remaining
        FROM (SELECT *, list_avg(amounts) AS mean, list_stddev_pop(amounts) AS spread FROM clipping)
    )
    WHERE len(remaining) < len(amounts) AND list_min(amounts) < list_max(amounts)
)
SELECT
    month,
    n,
    len(amounts) AS kept,
    rounds,
    list_avg(amounts) AS clipped_avg,
    list_stddev_pop(amounts) AS clipped_stddev
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY month)
