WITH ${rows(airings)}
SELECT ${typed_columns}, ${house_only},
    zone AS time_zone, group_owner, weekbreak, day_flag AS day_num, daypart,
    if(group_owner IS NULL, 'Unassigned', '') AS unassigned_flag,
    coalesce(group_owner, 'Unassigned') AS owner_label,
    concat(coalesce(TRY_CAST(trunc(rank) AS BIGINT), 0), '-', market) AS rk_mkt,
    substr(air_isci, 12, 1) AS designation, coalesce(units, 0) / 7 AS avg_day
FROM placed WHERE ${in_week}
