SELECT year, month, count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM period_trips
GROUP BY year, month
