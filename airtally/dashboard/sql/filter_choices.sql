WITH ${reports(airings)}
SELECT selector, choice, count(*) AS report_rows, min(air_date) AS first_date,
    max(air_date) AS last_date
FROM season_report UNPIVOT (choice FOR selector IN (
    affiliation, demo, sta_type, roster_owner, daypart, air_isci, roster_market, product, station))
GROUP BY ALL
