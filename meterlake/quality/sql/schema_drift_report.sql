WITH type_names(duckdb, spark) AS (
    VALUES
        ('INTEGER', 'int'), ('BIGINT', 'bigint'), ('DOUBLE', 'double'),
        ('VARCHAR', 'string'), ('TIMESTAMP', 'timestamp_ntz')
),
stored AS (
    SELECT 'tripdata_jan' AS table_name, lower(column_name) AS column_name, column_type, filled
    FROM (DESCRIBE tripdata_jan)
    JOIN (
        SELECT * FROM (SELECT count(COLUMNS(*)) FROM tripdata_jan)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    UNION ALL
    SELECT 'tripdata_main' AS table_name, lower(column_name) AS column_name, column_type, filled
    FROM (DESCRIBE tripdata_main)
    JOIN (
        SELECT * FROM (SELECT count(COLUMNS(*)) FROM tripdata_main)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    UNION ALL
    SELECT 'tripdata_later' AS table_name, lower(column_name) AS column_name, column_type, filled
    FROM (DESCRIBE tripdata_later)
    JOIN (
        SELECT * FROM (SELECT count(COLUMNS(*)) FROM tripdata_later)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    UNION ALL
    SELECT 'tripdata_text' AS table_name, lower(column_name) AS column_name, column_type, filled
    FROM (DESCRIBE tripdata_text)
    JOIN (
        SELECT * FROM (SELECT count(COLUMNS(*)) FROM tripdata_text)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
),
expected AS (
    SELECT
        unnest(['tripdata_jan', 'tripdata_main', 'tripdata_later', 'tripdata_text']) AS table_name,
        column_name,
        column_type AS expected_type
    FROM stored
    WHERE stored.table_name = 'tripdata_main'
)
SELECT
    table_name,
    column_name,
    (SELECT spark FROM type_names WHERE duckdb = column_type) AS stored_type,
    (SELECT spark FROM type_names WHERE duckdb = expected.expected_type) AS expected_type,
    CASE
        WHEN column_type IS NULL THEN 'missing'
        WHEN expected.expected_type IS NULL THEN 'extra'
        WHEN column_type <> expected.expected_type THEN 'retyped'
        ELSE 'same'
    END AS status,
    coalesce(filled, 0) AS filled_values
FROM stored
FULL JOIN expected USING (table_name, column_name)
