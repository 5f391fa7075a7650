WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM tripdata_jan
    UNION ALL BY NAME
    SELECT COLUMNS(*)::VARCHAR FROM tripdata_main
    UNION ALL BY NAME
    SELECT COLUMNS(*)::VARCHAR FROM tripdata_later
),
stacked AS (
    SELECT
        delivery_id::BIGINT AS delivery_id,
        column_name,
        text,
        CASE WHEN column_name <> 'store_and_fwd_flag' THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM texts
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id))))
)
SELECT
    delivery_id,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_values,
    count(DISTINCT CASE
        WHEN regexp_full_match(text, '-?\d+') THEN text
        WHEN number = floor(number) AND abs(number) < 1e30 THEN number::HUGEINT::VARCHAR
        WHEN isnan(number) THEN 'nan'
        ELSE text
    END) AS distinct_values,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM stacked
GROUP BY delivery_id, column_name
