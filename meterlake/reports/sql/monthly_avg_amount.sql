SELECT year, month, avg(total_amount) AS avg_total_amount
FROM period_trips
GROUP BY year, month
ORDER BY year, month
