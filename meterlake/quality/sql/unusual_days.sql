WITH daily AS (
    SELECT day::DATE AS pickup_date, count(pickup_datetime) AS trips
    FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN period_trips ON period_trips.pickup_date = day::DATE
    GROUP BY day
),
compared AS (
    SELECT own.pickup_date, own.trips, median(other.trips) AS usual_trips
    FROM daily AS own
    JOIN daily AS other ON abs(other.pickup_date - own.pickup_date) IN (0, 7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, trips / nullif(usual_trips, 0) AS ratio
FROM compared
WHERE abs(trips - usual_trips) > greatest(0.2 * usual_trips, 4 * sqrt(usual_trips + 1))
