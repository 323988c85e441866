WITH ${rows(airings)},
listed AS (
    SELECT station, count(*) AS roster_rows, count(DISTINCT roster) AS variants
    FROM roster WHERE station IS NOT NULL GROUP BY station HAVING count(*) > 1
)
SELECT station, roster_rows, variants, count(day) AS feed_rows,
    count(day) * (roster_rows - 1) AS surplus_rows,
    coalesce(sum(rating), 0) * (roster_rows - 1) AS surplus_trp
FROM listed LEFT JOIN promos USING (station) GROUP BY station, roster_rows, variants
