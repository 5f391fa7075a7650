WITH cells AS (
    SELECT
        floor(duration_seconds / 300)::BIGINT AS duration_bin,
        TRY_CAST(floor(total_amount / 5) AS BIGINT) AS amount_bin,
        count(*) AS trips
    FROM trips
    WHERE duration_seconds IS NOT NULL AND isfinite(total_amount)
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY duration_bin) AS share_of_duration_bin FROM cells
