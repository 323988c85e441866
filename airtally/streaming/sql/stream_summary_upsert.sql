WITH ${rows(airings)},
spots AS (
    SELECT monday AS week_start, station,
        coalesce(nullif(show_name, ''), 'Unlabelled') AS show_name, day, air_time, product,
        max(coalesce(seconds, 0)) AS seconds, sum(coalesce(rating, 0)) AS trp
    FROM promos SEMI JOIN roster USING (station) GROUP BY ALL
)
SELECT week_start, station, show_name, count(*) AS aired, sum(seconds) / 60 AS length_min,
    sum(trp) AS trp
FROM spots GROUP BY ALL
