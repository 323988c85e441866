WITH ${rows(airings)},
zoned AS (
    SELECT *, coalesce(TRY_CAST(trunc(rank) AS BIGINT), 0) AS whole_rank,
        (SELECT time_zone FROM markets m WHERE m.market_code = a.market_code
         ORDER BY line_no LIMIT 1) AS time_zone
    FROM dated a WHERE ${in_week}
)
SELECT ${typed_columns}, ${house_only},
    group_owner, time_zone, coalesce(${first_rule(a.time_zone)}.daypart, '') AS daypart,
    if(group_owner IS NULL, 'Unassigned', '') AS unassigned_flag,
    coalesce(group_owner, 'Unassigned') AS owner_label, coalesce(units, 0) / 7 AS avg_day,
    concat(market, ' ', whole_rank) AS mkt_rk, concat('00', whole_rank) AS mkt_rank00,
    right(mkt_rank00, 3) AS mkt_rank_right, concat(mkt_rank_right, ' -', market) AS rk_mkt
FROM zoned a
