WITH names AS (
    SELECT column_name AS name FROM measure_names UNION ALL SELECT 'pickup_hour'
),
stacked AS MATERIALIZED (
    SELECT trip, name, value
    FROM (SELECT *, row_number() OVER () AS trip FROM trips)
    UNPIVOT (value FOR name IN (duration_seconds, passenger_count, pickup_hour, total_amount))
    WHERE isfinite(value)
),
pairs AS (
    SELECT
        a.name AS column_a,
        b.name AS column_b,
        count(*) AS n,
        CASE
            WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
        END AS corr
    FROM stacked AS a
    JOIN stacked AS b USING (trip)
    GROUP BY a.name, b.name
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n, corr
FROM names AS a
JOIN names AS b ON a.name < b.name
LEFT JOIN pairs ON pairs.column_a = a.name AND pairs.column_b = b.name
