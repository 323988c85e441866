WITH ${reports(airings)}
SELECT * REPLACE (strftime(air_date, '%m/%d/%Y') AS air_date), 43 AS member_count FROM season_report
