-- Each former call sign's renaming, and in "ends" the walks from one that reach a last sign.
renamings AS (
    SELECT DISTINCT ON (former_station) former_station, station FROM roster_changes
    WHERE change_kind = 'put' AND former_station <> station
    ORDER BY changed_at DESC, change_id DESC
),
walks AS (
    SELECT former_station, station, [former_station] AS seen FROM renamings
    UNION ALL
    SELECT w.former_station, r.station, list_append(w.seen, w.station)
    FROM walks w JOIN renamings r ON r.former_station = w.station
    WHERE NOT list_contains(w.seen, w.station)
),
ends AS (FROM walks WHERE station NOT IN (SELECT former_station FROM renamings))
