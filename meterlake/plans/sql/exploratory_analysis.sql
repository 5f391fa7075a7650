SELECT
    'monthly_avg_amount' AS report,
    year,
    month,
    NULL::INTEGER AS pickup_hour,
    count(*) AS trips,
    avg(total_amount) AS average
FROM period_trips
GROUP BY year, month
UNION ALL
SELECT 'hourly_avg_passengers', NULL, NULL, pickup_hour, count(*), avg(passenger_count)
FROM trips
GROUP BY pickup_hour
