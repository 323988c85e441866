WITH ${rows(airings)},
judged AS (
    SELECT row_id, file_name, list_filter([
        if(${blank(product)}, 'product', NULL),
        if(${blank(station)}, 'station', NULL),
        if(day IS NULL, 'date', NULL),
        if(sec IS NULL, 'time', NULL),
        if((rank IS NULL AND NOT ${blank(mkt_rank)})
            OR (seconds IS NULL AND NOT ${blank(duration_cml)})
            OR (rating IS NULL AND NOT ${blank(act_ratings)})
            OR (viewers IS NULL AND NOT ${blank(act_impression)})
            OR (units IS NULL AND NOT ${blank(air_count)}), 'number', NULL),
        if(day IS NOT NULL AND air_day IS DISTINCT FROM strftime(day, '%a'), 'weekday', NULL),
        if(day IS NOT NULL AND ${date(week_of)} IS DISTINCT FROM monday, 'week', NULL),
        if(air_isci IS NULL OR length(air_isci) < 12, 'isci', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM parsed
)
SELECT * FROM judged WHERE len(faults) > 0
