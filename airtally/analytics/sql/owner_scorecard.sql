WITH ${rows(airings)},
spots AS (
    SELECT monday AS week_start, coalesce(group_owner, 'Unassigned') AS owner_label,
        station, day, air_time, product, max(coalesce(units, 0)) AS units,
        sum(viewers) FILTER (demo = 'HH') AS hh_timp
    FROM promos GROUP BY ALL
)
SELECT week_start, owner_label, count(DISTINCT station) AS stations, count(*) AS aired,
    sum(units) / 7 AS avg_day, coalesce(sum(hh_timp), 0) AS hh_timp,
    rank() OVER (PARTITION BY week_start ORDER BY count(*) DESC)::INT AS week_rank
FROM spots GROUP BY week_start, owner_label
