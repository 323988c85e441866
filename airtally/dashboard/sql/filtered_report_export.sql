WITH ${reports(airings)}
SELECT * FROM season_report
WHERE air_date BETWEEN '2026-05-04' AND '2026-06-07' AND affiliation IN ('NVQ', 'ORQ')
  AND demo IN ('HH', 'A25-54') AND sta_type IN ('Primary', 'Digital')
  AND daypart IN ('Prime', 'Access', 'Daytime', 'Early Fringe')
  AND product IN ('DUX', 'KEL', 'MOB', 'ZAR', 'FEY', 'GLO', 'HUV', 'JIB')
