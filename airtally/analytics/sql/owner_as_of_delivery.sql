WITH ${rows(airings)},
noticed AS (
    SELECT *, (SELECT c FROM roster_changes c
               WHERE c.station = p.station AND change_kind IN ('put', 'drop') AND changed_at <= day
               ORDER BY changed_at DESC, change_id DESC LIMIT 1) AS notice
    FROM promos p
)
SELECT coalesce(nullif(CASE WHEN notice IS NULL THEN group_owner
                            WHEN notice.change_kind = 'put' THEN ${trimmed(notice.roster_owner)}
                       END, ''), 'Unassigned') AS owner_label,
    monday AS week_start, count(*) AS feed_rows, count(DISTINCT station) AS stations,
    coalesce(sum(rating) FILTER (demo = 'HH'), 0) AS hh_trp
FROM noticed GROUP BY 1, 2
