WITH ${rows(airings)},
spots AS (
    SELECT depth::INT AS group_depth, if(depth > 0, affiliation, NULL) AS affiliation,
        if(depth > 1, roster_market, NULL) AS roster_market,
        if(depth > 2, station, NULL) AS station, (station, day, air_time, product) AS spot,
        max(coalesce(seconds, 0)) AS longest,
        max(if(day_num = 1, coalesce(seconds, 0), 0)) AS longest_on_weekday,
        sum(coalesce(rating, 0)) AS trp, sum(coalesce(viewers, 0)) AS timp
    FROM promos JOIN roster USING (station) JOIN range(4) t(depth) ON true
    GROUP BY ALL
)
SELECT group_depth, affiliation, roster_market, station, count(*) AS aired,
    sum(longest) / 60 AS length_min, sum(longest_on_weekday) / 60 AS weekday_min,
    sum(trp) AS trp, sum(timp) AS timp
FROM spots GROUP BY ALL
