WITH ${rows(airings)},
creatives AS (
    SELECT product, air_isci, designation, count(DISTINCT (station, day, air_time)) AS aired,
        count(DISTINCT station) AS stations, min(day) AS first_date, max(day) AS last_date
    FROM promos WHERE NOT ${blank(air_isci)} GROUP BY ALL
)
SELECT *,
    (SELECT isci_title FROM promos p
     WHERE p.product = c.product AND p.air_isci = c.air_isci AND NOT ${blank(isci_title)}
     GROUP BY isci_title ORDER BY count(*) DESC, isci_title LIMIT 1) AS usual_title,
    aired / sum(aired) OVER (PARTITION BY product) AS aired_share
FROM creatives c
