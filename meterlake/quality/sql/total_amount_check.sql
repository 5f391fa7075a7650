WITH charged AS (
    SELECT
        *,
        [
            coalesce(charge, 0)
            FOR charge IN [
                fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, congestion_surcharge, airport_fee
            ]
        ] AS charges
    FROM trips
),
gaps AS (
    SELECT
        *,
        CASE
            WHEN isfinite(total_amount) AND list_bool_and([isfinite(c) FOR c IN charges])
            THEN abs(total_amount - list_sum(charges))
        END AS gap
    FROM charged
)
SELECT
    delivery_id,
    vendorid,
    count(*) AS trips,
    count(gap) AS checked_trips,
    count(*) FILTER (gap > 0.005) AS mismatched_trips,
    coalesce(sum(gap) FILTER (gap > 0.005), 0) AS total_gap
FROM gaps
GROUP BY delivery_id, vendorid
