SELECT
    pulocationid,
    count(total_amount) AS n,
    avg(total_amount) AS mean,
    stddev_samp(total_amount) AS stddev,
    min(total_amount) AS min,
    quantile_cont(total_amount, 0.25) AS p25,
    quantile_cont(total_amount, 0.5) AS p50,
    quantile_cont(total_amount, 0.75) AS p75,
    max(total_amount) AS max
FROM trips
WHERE isfinite(total_amount)
GROUP BY pulocationid
