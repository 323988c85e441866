WITH ${rows(airings)}
SELECT station, day AS air_date, air_time, product, count(*) AS feed_rows,
    count(*) FILTER (demo = 'HH') = 0 AS no_household,
    count(demo) > count(DISTINCT demo) AS repeated_demo,
    count(DISTINCT seconds) > 1 AS length_conflict,
    count(DISTINCT air_isci) > 1 AS creative_conflict
FROM dated GROUP BY station, day, air_time, product
HAVING no_household OR repeated_demo OR length_conflict OR creative_conflict
