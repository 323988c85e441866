WITH ${rows(airings)},
spots AS (
    SELECT station, monday, day, air_time, product, sec, overnight,
        max(coalesce(seconds, 0)) AS seconds
    FROM dated WHERE station IS NOT NULL GROUP BY ALL
)
SELECT station, monday AS week_start, count(*) AS spots,
    count(*) FILTER (overnight) AS overnight_spots, count(*) FILTER (sec IS NULL) AS untimed_spots,
    overnight_spots / count(*) AS overnight_share,
    coalesce(sum(seconds) FILTER (overnight), 0) / 60 AS overnight_min
FROM spots GROUP BY station, monday
