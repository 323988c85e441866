WITH ${rows(airings)},
spots AS (
    SELECT monday AS week_start, product, daypart, station, day, air_time,
        max(coalesce(seconds, 0)) AS seconds, sum(rating) FILTER (demo = 'HH') AS hh_trp
    FROM placed GROUP BY ALL
)
SELECT week_start, product, daypart, count(*) AS aired, sum(seconds) / 60 AS length_min,
    coalesce(sum(hh_trp), 0) AS hh_trp,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start, product) AS aired_share
FROM spots GROUP BY week_start, product, daypart
