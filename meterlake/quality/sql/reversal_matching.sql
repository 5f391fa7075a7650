SELECT
    vendorid,
    pickup_datetime,
    dropoff_datetime,
    abs(total_amount) AS amount,
    count(*) FILTER (total_amount > 0) AS charges,
    count(*) FILTER (total_amount < 0) AS reversals,
    greatest(reversals - charges, 0) AS unmatched_reversals
FROM trips
WHERE isfinite(total_amount)
GROUP BY vendorid, pickup_datetime, dropoff_datetime, amount
HAVING reversals > 0
