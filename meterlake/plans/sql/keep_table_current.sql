WITH copies AS (
    SELECT
        year(tpep_pickup_datetime)::INTEGER AS year,
        month(tpep_pickup_datetime)::INTEGER AS month,
        count(*) FILTER (was_stored) AS stored,
        count(*) FILTER (NOT was_stored) AS loaded
    FROM (
        SELECT *, true AS was_stored FROM tripdata_jan
        UNION ALL BY NAME
        SELECT *, false AS was_stored FROM tripdata_main
    )
    GROUP BY
        TRY_CAST(vendorid AS INTEGER), passenger_count, total_amount,
        tpep_pickup_datetime, tpep_dropoff_datetime
), outcomes AS (
    SELECT 'overwrite' AS load_kind, year, month, loaded AS kept FROM copies
    UNION ALL
    SELECT 'reissue', year, month, loaded FROM copies
    UNION ALL
    SELECT 'backfill', year, month, stored + if(year = 2023 AND month = 3, loaded, 0) FROM copies
    UNION ALL
    SELECT 'stream', year, month, stored + loaded FROM copies
    UNION ALL
    SELECT 'merge', year, month, greatest(stored, loaded) FROM copies
)
SELECT load_kind, year, month, sum(kept)::BIGINT AS trips FROM outcomes WHERE kept > 0 GROUP BY ALL
