WITH files AS (
    SELECT *, nullif(regexp_extract(file_name, '\d{4}-(0[1-9]|1[0-2])'), '') AS claim
    FROM deliveries
)
SELECT
    delivery_id,
    file_name,
    year,
    month,
    (year - claim[1:4]::INTEGER) * 12 + month - claim[6:7]::INTEGER AS month_offset,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery_id) AS share
FROM delivered_trips
LEFT JOIN files USING (delivery_id)
GROUP BY delivery_id, file_name, claim, year, month
