WITH ${rows(airings)}, ${season_weeks}
SELECT * FROM weeks w, LATERAL (${report(placed WHERE monday = w.week_start)})
