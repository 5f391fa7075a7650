WITH grid AS (
    SELECT unnest([2, 3, 4, 5]) AS month, column_name FROM measure_names
),
compared AS (
    SELECT
        grid.month,
        grid.column_name,
        value,
        count(value) FILTER (m.month = grid.month) AS now,
        count(value) FILTER (m.month < grid.month) AS before
    FROM grid
    LEFT JOIN (SELECT * FROM measures WHERE year = 2023) AS m
        ON m.column_name = grid.column_name AND m.month BETWEEN grid.month - 1 AND grid.month
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        sum(now) OVER rising / nullif(sum(now) OVER whole, 0)
            - sum(before) OVER rising / nullif(sum(before) OVER whole, 0) AS gap
    FROM compared
    WINDOW
        whole AS (PARTITION BY month, column_name),
        rising AS (PARTITION BY month, column_name ORDER BY value)
)
SELECT
    month,
    column_name,
    sum(now)::BIGINT AS n,
    sum(before)::BIGINT AS n_previous,
    max(abs(gap)) AS distance
FROM shares
GROUP BY month, column_name
