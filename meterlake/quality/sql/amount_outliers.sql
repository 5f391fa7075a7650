SELECT
    delivery_id,
    pulocationid,
    pickup_datetime,
    total_amount,
    quantile_cont(total_amount, 0.25) OVER (PARTITION BY pulocationid) AS q1,
    quantile_cont(total_amount, 0.75) OVER (PARTITION BY pulocationid) AS q3
FROM trips
WHERE isfinite(total_amount)
QUALIFY greatest(q1 - total_amount, total_amount - q3) > 3 * (q3 - q1) + 0.001
