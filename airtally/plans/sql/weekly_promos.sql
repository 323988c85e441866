WITH ${rows(airings)}
SELECT * EXCLUDE (row_id, file_name, day) REPLACE (day AS air_date), ${house_only}
FROM (SELECT raw.*, day FROM promos WHERE ${in_week})
