WITH files AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(file_name, '\d{4}-(0[1-9]|1[0-2])') || '-01' AS DATE) AS first_day
    FROM deliveries
)
SELECT
    delivery_id,
    file_name,
    pickup_datetime,
    total_amount,
    (first_day - pickup_date)::INTEGER AS days_late
FROM delivered_trips
JOIN files USING (delivery_id)
WHERE pickup_datetime < first_day
