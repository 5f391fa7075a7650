WITH routes AS (
    SELECT
        pulocationid,
        dolocationid,
        count(*) AS trips,
        avg(total_amount) AS avg_total_amount,
        median(duration_seconds / 60) FILTER (dropoff_datetime > pickup_datetime) AS median_minutes
    FROM period_trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    there.pulocationid,
    there.dolocationid,
    there.trips,
    there.trips / sum(there.trips) OVER (PARTITION BY there.pulocationid) AS origin_share,
    coalesce(back.trips, 0) AS return_trips,
    there.avg_total_amount,
    there.median_minutes
FROM routes AS there
LEFT JOIN routes AS back
    ON back.pulocationid = there.dolocationid AND back.dolocationid = there.pulocationid
