-- The full grid whose columns are the values of $1.
WITH ${rows(airings)},
spots AS (
    SELECT roster_rank, roster_market, station, affiliation,
        coalesce(nullif($1, ''), 'Unlabelled') AS label, day, air_time, product,
        max(coalesce(seconds, 0)) AS seconds, sum(coalesce(rating, 0)) AS trp
    FROM promos JOIN roster USING (station) GROUP BY ALL
)
SELECT l.*, c.label AS $1, count(s.day) AS aired, coalesce(sum(s.seconds), 0) / 60 AS length_min,
    coalesce(sum(s.trp), 0) AS trp
FROM (SELECT DISTINCT roster_rank, roster_market, station, affiliation FROM roster) l
JOIN (SELECT DISTINCT label FROM spots) c ON true
LEFT JOIN spots s ON s.station = l.station AND s.label = c.label
    AND s.roster_rank IS NOT DISTINCT FROM l.roster_rank
    AND s.roster_market IS NOT DISTINCT FROM l.roster_market
    AND s.affiliation IS NOT DISTINCT FROM l.affiliation
GROUP BY ALL
