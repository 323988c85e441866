WITH ${rows(airings)},
pairs AS (
    SELECT network, time_zone, air_day, x.line_no AS first_line_no, y.line_no AS second_line_no,
        x.daypart AS first_daypart, y.daypart AS second_daypart,
        greatest(x.start_sec, y.start_sec) AS from_sec, least(x.end_sec, y.end_sec) AS to_sec
    FROM rules x JOIN rules y USING (network, time_zone, air_day)
    WHERE x.line_no < y.line_no AND x.start_sec <= x.end_sec AND y.start_sec <= y.end_sec
)
SELECT * EXCLUDE (network, time_zone, air_day),
    (SELECT count(*) FROM parsed a
     WHERE a.network = p.network AND a.zone = p.time_zone AND a.air_day = p.air_day
       AND a.sec BETWEEN from_sec AND to_sec) AS feed_rows
FROM pairs p WHERE from_sec <= to_sec
