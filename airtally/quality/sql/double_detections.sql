WITH ${rows(airings)},
spots AS (
    SELECT DISTINCT station, product, air_time, day + to_seconds(sec) AS moment
    FROM dated WHERE station IS NOT NULL AND sec IS NOT NULL
),
openers AS (
    SELECT DISTINCT station, product, moment FROM spots s
    WHERE NOT EXISTS (FROM spots o WHERE o.station = s.station AND o.product = s.product
                      AND o.moment < s.moment AND o.moment >= s.moment - INTERVAL 5 SECOND)
)
SELECT s.station, s.product, o.moment AS first_at, max(s.moment) AS last_at, count(*) AS spots
FROM spots s
ASOF JOIN openers o ON o.station = s.station AND o.product = s.product AND s.moment >= o.moment
GROUP BY ALL HAVING count(*) > 1
