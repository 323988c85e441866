WITH ${rows(airings)}
SELECT product, day - back::INT AS first_date, day - back::INT + 6 AS last_date,
    count(*) AS feed_rows, sum(coalesce(rating, 0)) AS hh_trp,
    sum(coalesce(viewers, 0)) AS hh_timp, sum(coalesce(units, 0)) / 7 AS avg_day
FROM promos JOIN range(7) t(back) ON true WHERE demo = 'HH' GROUP BY ALL
