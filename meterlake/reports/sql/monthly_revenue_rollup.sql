SELECT
    ['month_vendor', 'month', 'vendor', 'total'][grouping(month, vendorid) + 1] AS level,
    month,
    vendorid,
    count(*) AS trips,
    sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
    avg(total_amount) FILTER (isfinite(total_amount)) AS avg_total_amount,
    revenue / count(DISTINCT month(pickup_datetime)) AS revenue_per_month
FROM period_trips
GROUP BY CUBE (month, vendorid)
HAVING count(*) > 0
