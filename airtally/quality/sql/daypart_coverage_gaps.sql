WITH ${rows(airings)},
covering AS (SELECT *, (network, time_zone, air_day) AS key FROM rules WHERE start_sec <= end_sec),
candidates AS (
    SELECT network, time_zone, air_day, 0 AS from_sec FROM rules
    UNION SELECT network, zone, air_day, 0 FROM parsed
    UNION SELECT network, time_zone, air_day, end_sec + 1 FROM covering WHERE end_sec < 86399
),
gaps AS (
    SELECT *, (SELECT coalesce(min(start_sec), 86400) - 1 FROM covering
               WHERE key = (c.network, c.time_zone, c.air_day) AND start_sec > from_sec) AS to_sec
    FROM candidates c
    WHERE network || time_zone || air_day IS NOT NULL AND NOT EXISTS (
        FROM covering
        WHERE key = (c.network, c.time_zone, c.air_day) AND from_sec BETWEEN start_sec AND end_sec)
)
SELECT *, (SELECT count(*) FROM parsed a
           WHERE a.network = g.network AND a.zone = g.time_zone AND a.air_day = g.air_day
             AND a.sec BETWEEN from_sec AND to_sec) AS feed_rows
FROM gaps g
