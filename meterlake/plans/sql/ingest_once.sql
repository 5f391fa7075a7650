WITH landed AS (
    SELECT delivery_id AS id FROM raw_trips UNION ALL SELECT delivery_id FROM tripdata_text
)
SELECT file_name, delivery_id, landed_at, count(id) AS row_count
FROM editions
LEFT JOIN landed ON id = delivery_id
WHERE is_first
GROUP BY ALL
