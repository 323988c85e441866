WITH RECURSIVE ${renamings}
SELECT r.former_station, e.station AS current_station, len(e.seen)::INT AS hops,
    (SELECT count(*) FROM airings a WHERE a.station = r.former_station) AS feed_rows,
    EXISTS (FROM roster s WHERE s.station = e.station)
        AND NOT EXISTS (FROM roster s WHERE s.station = r.former_station) AS recoverable
FROM renamings r LEFT JOIN ends e USING (former_station)
