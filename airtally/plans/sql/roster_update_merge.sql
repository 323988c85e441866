WITH winners AS (
    SELECT DISTINCT ON (station) * FROM roster_changes
    WHERE station IS NOT NULL AND change_kind IN ('put', 'drop')
    ORDER BY changed_at DESC, change_id DESC
)
SELECT *, 'kept' AS origin, NULL::BIGINT AS change_id FROM roster ANTI JOIN winners USING (station)
UNION ALL
SELECT roster_rank, roster_market, station, affiliation, roster_owner, mkt_type, sta_type,
    if(station IN (SELECT station FROM roster), 'updated', 'added'), change_id
FROM winners WHERE change_kind = 'put'
