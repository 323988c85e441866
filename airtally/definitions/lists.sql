-- The lists, trimmed and reduced to the first line of each key.
owner_of AS (
    SELECT DISTINCT ON (key) ${trimmed(station)} AS key, ${trimmed(group_owner)} AS value
    FROM station_owners ORDER BY line_no
),
zone_of AS (
    SELECT DISTINCT ON (key) ${trimmed(market_code)} AS key, ${trimmed(time_zone)} AS value
    FROM markets ORDER BY line_no
),
show_of AS (
    SELECT DISTINCT ON (key) ${trimmed(product)} AS key, ${trimmed(show_name)} AS value
    FROM product_translations ORDER BY line_no
),
weekbreak_of AS (
    SELECT DISTINCT ON (key)
        ${trimmed(air_day)} AS key, ${trimmed(weekbreak)} AS value, ${trimmed(day_num)} AS flag
    FROM weekbreaks ORDER BY line_no
),
rules AS (
    SELECT line_no, ${trimmed(network)} AS network, ${trimmed(time_zone)} AS time_zone,
        ${trimmed(air_day)} AS air_day, ${time(start_time)} AS start_sec,
        ${time(end_time)} AS end_sec, daypart
    FROM dayparts
)
