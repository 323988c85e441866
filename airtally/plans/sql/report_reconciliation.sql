WITH ${rows(airings)}
SELECT
    CASE WHEN day IS NULL THEN 'undated' WHEN NOT ${in_week} THEN 'other_dates'
         WHEN overnight THEN 'overnight'
         WHEN NOT is_tracked AND ${tidy_code(product)} IN (SELECT product FROM tracked_products)
             THEN 'misspelled_product'
         WHEN NOT is_tracked THEN 'untracked'
         WHEN station IN (SELECT station FROM roster) THEN 'reported'
         WHEN ${tidy_code(station)} IN (SELECT station FROM roster) THEN 'misspelled_station'
         ELSE 'off_roster' END AS fate,
    count(*) AS feed_rows, count(DISTINCT station) AS stations,
    coalesce(sum(rating) FILTER (demo = 'HH'), 0) AS hh_trp
FROM parsed GROUP BY 1
