SELECT
    year,
    month,
    count(*) FILTER (is_first) AS first_trips,
    avg(total_amount) FILTER (is_first AND isfinite(total_amount)) AS first_avg,
    count(*) FILTER (is_current) AS current_trips,
    avg(total_amount) FILTER (is_current AND isfinite(total_amount)) AS current_avg,
    current_avg - first_avg AS change
FROM delivered_trips
JOIN editions USING (delivery_id)
WHERE year = 2023 AND month BETWEEN 1 AND 5 AND (is_first OR is_current)
GROUP BY year, month
