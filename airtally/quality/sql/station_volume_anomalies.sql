WITH ${rows(airings)},
used AS (
    SELECT DISTINCT station, day, air_time, product
    FROM dated WHERE station IS NOT NULL AND ${in_season}
),
daily AS (
    SELECT station, day AS air_date, count(used.product) AS spots
    FROM (SELECT DISTINCT station, DATE '2026-04-20' + unnest(range(56))::INT AS day FROM used)
    LEFT JOIN used USING (station, day) GROUP BY ALL
),
centred AS (SELECT *, median(spots) OVER (PARTITION BY station) AS median_spots FROM daily),
scaled AS (
    SELECT *, greatest(median(abs(spots - median_spots)) OVER (PARTITION BY station), 1) AS spread
    FROM centred
)
SELECT *, (spots - median_spots) / spread AS score FROM scaled WHERE abs(score) >= 4
