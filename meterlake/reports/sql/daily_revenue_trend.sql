WITH daily AS (
    SELECT
        day::DATE AS pickup_date,
        count(pickup_datetime) AS trips,
        coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
    FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN period_trips ON period_trips.pickup_date = day::DATE
    GROUP BY day
)
SELECT
    *,
    avg(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS revenue_7d_avg,
    CASE
        WHEN abs(lag(revenue, 7) OVER days) > 0.005 THEN revenue / lag(revenue, 7) OVER days
    END AS week_ratio,
    sum(revenue) OVER (PARTITION BY month(pickup_date) ORDER BY pickup_date) AS month_to_date
FROM daily
WINDOW days AS (ORDER BY pickup_date)
