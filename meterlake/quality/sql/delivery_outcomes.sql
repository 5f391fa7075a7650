WITH counts AS (
    SELECT delivery_id, count(*) AS n
    FROM (SELECT delivery_id FROM raw_trips UNION ALL SELECT delivery_id FROM tripdata_text)
    GROUP BY delivery_id
)
SELECT
    delivery_id,
    file_name,
    landed_at,
    CASE
        WHEN file_name IS NULL THEN 'not_logged'
        WHEN NOT is_complete THEN 'incomplete'
        WHEN file_name NOT LIKE '%.parquet' THEN 'not_parquet'
        WHEN file_name LIKE '%/%' THEN 'in_subfolder'
        WHEN is_first THEN if(is_current, 'only_edition', 'first_edition')
        ELSE if(is_current, 'last_edition', 'middle_edition')
    END AS outcome,
    coalesce(n, 0) AS row_count
FROM deliveries
LEFT JOIN (SELECT delivery_id, is_first, is_current FROM editions) USING (delivery_id)
FULL JOIN counts USING (delivery_id)
