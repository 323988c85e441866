WITH ${rows(airings)},
owners AS (
    SELECT DISTINCT station, nullif(${trimmed(roster_owner)}, '') AS roster_owner,
        nullif(value, '') AS group_owner
    FROM roster LEFT JOIN owner_of ON key = station WHERE station IS NOT NULL
)
SELECT *,
    CASE WHEN roster_owner IS NULL THEN 'roster_blank' WHEN group_owner IS NULL THEN 'list_blank'
         ELSE 'different' END AS mismatch,
    (SELECT count(DISTINCT (day, air_time, product)) FROM dated a
     WHERE a.station = o.station) AS spots
FROM owners o WHERE roster_owner IS DISTINCT FROM group_owner
