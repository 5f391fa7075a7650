WITH names AS (
    SELECT column_name AS name FROM measure_names UNION ALL SELECT 'trip_distance'
),
complete AS (
    SELECT *, row_number() OVER () AS trip
    FROM trips
    WHERE isfinite(duration_seconds) AND isfinite(passenger_count)
        AND isfinite(total_amount) AND isfinite(trip_distance)
),
ranked AS MATERIALIZED (
    SELECT
        trip,
        name,
        rank() OVER (PARTITION BY name ORDER BY value)
            + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS place
    FROM complete
    UNPIVOT (value FOR name IN (duration_seconds, passenger_count, total_amount, trip_distance))
),
pairs AS (
    SELECT
        a.name AS column_a,
        b.name AS column_b,
        count(*) AS n,
        CASE
            WHEN min(a.place) < max(a.place) AND min(b.place) < max(b.place)
            THEN corr(a.place, b.place)
        END AS rank_corr
    FROM ranked AS a
    JOIN ranked AS b USING (trip)
    GROUP BY a.name, b.name
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n, rank_corr
FROM names AS a
JOIN names AS b ON a.name < b.name
LEFT JOIN pairs ON pairs.column_a = a.name AND pairs.column_b = b.name
