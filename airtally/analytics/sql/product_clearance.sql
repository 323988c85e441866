WITH ${rows(airings)}, ${season_weeks}
SELECT week_start, t.product, affiliation, count(*) AS roster_stations,
    count(a.station) AS airing_stations, count(a.station) / count(*) AS clearance
FROM (SELECT DISTINCT affiliation, station FROM roster WHERE station IS NOT NULL) r
JOIN tracked_products t ON true JOIN weeks ON true
LEFT JOIN (SELECT DISTINCT station, product, monday FROM promos) a
    ON a.station = r.station AND a.product = t.product AND a.monday = week_start
GROUP BY ALL
