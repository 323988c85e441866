WITH ${rows(airings)}
SELECT product, count(*) AS feed_rows, count(DISTINCT file_name) AS files,
    count(DISTINCT station) AS stations, min(day) AS first_date, max(day) AS last_date,
    (SELECT t.product FROM tracked_products t
     WHERE t.product = ${tidy_code(a.product)}) AS likely_code
FROM parsed a WHERE NOT is_tracked GROUP BY product
