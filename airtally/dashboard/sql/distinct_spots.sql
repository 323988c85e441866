WITH ${rows(airings)}
SELECT station, day AS air_date, air_time, product, count(*) AS feed_rows,
    count(DISTINCT demo) AS demos, max(coalesce(seconds, 0)) AS length_sec,
    sum(coalesce(rating, 0)) AS trp
FROM promos GROUP BY ALL
