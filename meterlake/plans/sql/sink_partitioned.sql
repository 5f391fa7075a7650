SELECT
    'year=' || coalesce(year::VARCHAR, '__HIVE_DEFAULT_PARTITION__')
        || '/month=' || coalesce(month::VARCHAR, '__HIVE_DEFAULT_PARTITION__') AS folder,
    count(*) AS trips,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup
FROM trips
GROUP BY year, month
