WITH ${reports(airings)},
spots AS (
    SELECT roster_rank, roster_market, station, affiliation,
        coalesce(nullif(show_name, ''), 'Unlabelled') AS show_name, air_date, air_time, product,
        max(length_in_min) AS minutes, sum(trp) AS trp
    FROM season_report
    WHERE air_date BETWEEN '2026-04-27' AND '2026-06-07' AND demo IN ('A25-54', 'A18-49')
      AND daypart IN ('Prime', 'Access', 'Late News')
    GROUP BY ALL
)
SELECT roster_rank, roster_market, station, affiliation, show_name, count(*) AS aired,
    sum(minutes) AS length_min, sum(trp) AS trp
FROM spots GROUP BY ALL
