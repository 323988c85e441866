WITH ${rows(airings)},
ordered AS (
    SELECT *, string_split(buy_fm_to, '-') AS hours,
        ${time(hours[1])} AS opens, ${time(hours[2])} AS closes
    FROM dated
)
SELECT row_id, station, product, day AS air_date,
    coalesce(length(buy_rotation) = 7 AND buy_rotation[isodow(day)] = '-', false) AS wrong_day,
    coalesce(len(hours) = 2
        AND (sec - opens + 86400) % 86400 > (closes - 1 - opens + 86400) % 86400,
        false) AS wrong_time,
    NOT ${blank(buy_commercial)} AND NOT ${blank(air_isci)}
        AND ${trimmed(buy_commercial)} <> ${trimmed(air_isci)} AS wrong_creative,
    coalesce(${number(length_of_spot)} <> seconds, false) AS wrong_length
FROM ordered WHERE wrong_day OR wrong_time OR wrong_creative OR wrong_length
