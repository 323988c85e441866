WITH ${rows(airings)},
active AS (SELECT DISTINCT station, day FROM promos SEMI JOIN roster USING (station))
SELECT a.station, a.day + 1 AS silent_from, min(b.day) - 1 AS silent_to,
    (min(b.day) - a.day - 1)::INT AS silent_days
FROM active a JOIN active b ON b.station = a.station AND b.day > a.day
GROUP BY a.station, a.day HAVING silent_days >= 3
