WITH ${rows(airings)},
weeks AS (
    SELECT product,
        unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday
    FROM promos GROUP BY product
),
totals AS (
    SELECT product, monday AS week_start,
        count(DISTINCT (station, day, air_time)) FILTER (day IS NOT NULL) AS aired,
        coalesce(sum(rating) FILTER (demo = 'HH'), 0) AS hh_trp
    FROM weeks LEFT JOIN promos USING (product, monday) GROUP BY product, monday
)
SELECT *, aired - lag(aired) OVER w AS aired_change, sum(hh_trp) OVER w AS running_hh_trp
FROM totals WINDOW w AS (PARTITION BY product ORDER BY week_start)
