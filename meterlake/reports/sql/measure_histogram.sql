SELECT
    column_name,
    TRY_CAST(floor(value / width) AS BIGINT) AS bin,
    count(*) AS n
FROM measures
JOIN (
    VALUES ('passenger_count', 1), ('total_amount', 5), ('duration_seconds', 300)
) AS widths(column_name, width) USING (column_name)
GROUP BY ALL
