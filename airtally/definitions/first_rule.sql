-- The first rule that covers the row "a" in the time zone $1.
(SELECT r FROM rules r
 WHERE r.network = a.network AND r.time_zone = $1 AND r.air_day = a.air_day
   AND a.sec BETWEEN r.start_sec AND r.end_sec
 ORDER BY r.line_no LIMIT 1)
