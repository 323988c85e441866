WITH ${rows(airings)}
SELECT row_id, station, product, demo, day AS air_date, air_time, seconds AS duration_cml,
    rating AS act_ratings, zone AS time_zone, weekbreak,
    coalesce(group_owner, 'Unassigned') AS owner_label, daypart, designation
FROM placed
