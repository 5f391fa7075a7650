-- Unicode lists the digits of every script in runs from 0 to 9.
WITH digits AS (
    SELECT chr(code::INTEGER) AS digit, (row_number() OVER (ORDER BY code) - 1) % 10 AS value
    FROM range(48, 131072) AS points(code)
    WHERE CASE
        WHEN code NOT BETWEEN 55296 AND 57343 THEN regexp_full_match(chr(code::INTEGER), '\p{Nd}')
    END
)
SELECT
    delivery_id,
    vendorid AS vendorid_text,
    TRY_CAST(
        translate(
            regexp_extract(
                vendorid, '^[\s\v\x85\pZ]*([+-]?\p{Nd}+(_\p{Nd}+)*)[\s\v\x85\pZ]*$', 1
            ),
            (SELECT string_agg(digit, '' ORDER BY digit) FROM digits) || '_',
            (SELECT string_agg(value, '' ORDER BY digit) FROM digits)
        ) AS BIGINT
    ) AS vendorid
FROM tripdata_text
