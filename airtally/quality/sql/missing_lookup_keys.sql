WITH ${rows(airings)},
misses AS (
    SELECT 'roster' AS lookup_name, station AS missing_key, day
    FROM tracked ANTI JOIN roster USING (station)
    UNION ALL SELECT 'station_owners', station, day FROM tracked ANTI JOIN owner_of ON key = station
    UNION ALL SELECT 'markets', market_code, day FROM tracked ANTI JOIN zone_of ON key = market_code
    UNION ALL SELECT 'weekbreaks', air_day, day FROM tracked ANTI JOIN weekbreak_of ON key = air_day
    UNION ALL
    SELECT 'product_translations', product, day FROM tracked ANTI JOIN show_of ON key = product
)
SELECT lookup_name, missing_key, count(*) AS feed_rows, min(day) AS first_date,
    max(day) AS last_date
FROM misses GROUP BY ALL
