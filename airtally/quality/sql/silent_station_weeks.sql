WITH ${rows(airings)}, ${season_weeks}
SELECT station, week_start,
    (SELECT max(day) FROM promos p WHERE p.station = s.station AND day < week_start) AS last_aired,
    (SELECT count(*) FROM parsed p
     WHERE p.station = s.station AND monday = week_start) AS filtered_rows
FROM (SELECT DISTINCT station FROM roster WHERE station IS NOT NULL) s JOIN weeks ON true
WHERE NOT EXISTS (FROM promos p WHERE p.station = s.station AND monday = week_start)
