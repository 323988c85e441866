WITH ${rows(airings)},
moments AS (
    SELECT DISTINCT station, product, monday, epoch(day)::BIGINT + sec AS moment
    FROM dated WHERE station IS NOT NULL AND sec IS NOT NULL
),
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY station, product ORDER BY moment) AS gap
    FROM moments
)
SELECT station, product, monday AS week_start, count(*) AS moments,
    count(*) FILTER (gap < 900) AS tight_gaps, min(gap) AS min_gap_sec,
    median(gap) AS median_gap_sec
FROM gaps GROUP BY ALL
