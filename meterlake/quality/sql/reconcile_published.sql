WITH published AS (
    SELECT vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
    FROM trips
),
expected AS (
    SELECT vendorid, passenger_count, total_amount, pickup_datetime, dropoff_datetime, year, month
    FROM current_trips
),
labelled AS (
    SELECT year, month, 'published' AS side FROM published
    UNION ALL
    SELECT year, month, 'expected' FROM expected
    UNION ALL
    SELECT year, month, 'missing' FROM (FROM expected EXCEPT ALL FROM published)
    UNION ALL
    SELECT year, month, 'surplus' FROM (FROM published EXCEPT ALL FROM expected)
)
SELECT
    year,
    month,
    count(*) FILTER (side = 'published') AS published_trips,
    count(*) FILTER (side = 'expected') AS expected_trips,
    count(*) FILTER (side = 'missing') AS missing_trips,
    count(*) FILTER (side = 'surplus') AS surplus_trips
FROM labelled
GROUP BY year, month
