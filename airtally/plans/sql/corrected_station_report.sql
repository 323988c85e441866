WITH RECURSIVE ${renamings},
recovered AS (
    SELECT former_station, e.station AS current_station
    FROM ends e SEMI JOIN roster r ON r.station = e.station
    ANTI JOIN roster f ON f.station = e.former_station
),
corrected AS (
    SELECT a.* REPLACE (coalesce(current_station, station) AS station)
    FROM (SELECT DISTINCT * EXCLUDE (row_id, file_name) FROM airings) a
    LEFT JOIN recovered ON former_station = station
),
listed_once AS (
    SELECT DISTINCT ON (station) * FROM roster WHERE station IS NOT NULL
    ORDER BY
        len(list_filter(
            [roster_rank, roster_market, affiliation, roster_owner, mkt_type, sta_type],
            lambda cell: NOT (${blank(cell)}))) DESC,
        roster_rank DESC, roster_market DESC, affiliation DESC, roster_owner DESC, mkt_type DESC,
        sta_type DESC
)
SELECT * FROM (WITH roster AS (FROM listed_once), ${reports(corrected)} FROM week_report)
