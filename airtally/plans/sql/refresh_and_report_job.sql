WITH ${merged}, ${reports(merged)}
SELECT * REPLACE (strftime(air_date, '%m/%d/%Y') AS air_date) FROM week_report
