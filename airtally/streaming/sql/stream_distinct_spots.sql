WITH ${rows(airings)}
SELECT DISTINCT station, day AS air_date, air_time, product FROM promos
