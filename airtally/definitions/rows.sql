-- The feed rows of table $1 with what can be read from them; "raw" is the row as it came.
${lists},
parsed AS (
    SELECT a.*, a AS raw,
        ${date(air_date)} AS day,
        date_trunc('week', day)::DATE AS monday,
        ${time(air_time)} AS sec,
        coalesce(sec BETWEEN 7200 AND 21599, false) AS overnight,
        ${number(mkt_rank)} AS rank,
        ${number(duration_cml)} AS seconds,
        ${number(act_ratings)} AS rating,
        ${number(act_impression)} AS viewers,
        ${number(air_count)} AS units,
        coalesce(substr(air_isci, 12, 1), '') AS designation,
        z.value AS zone, o.value AS group_owner, s.value AS show_name, w.value AS weekbreak,
        w.flag AS day_flag,
        coalesce(TRY_CAST(regexp_extract(w.flag, '^[+-]?\d+$') AS BIGINT), 0) AS day_num,
        coalesce(product IN (SELECT product FROM tracked_products), false) AS is_tracked
    FROM $1 a
    LEFT JOIN zone_of z ON z.key = a.market_code
    LEFT JOIN owner_of o ON o.key = a.station
    LEFT JOIN show_of s ON s.key = a.product
    LEFT JOIN weekbreak_of w ON w.key = a.air_day
),
tracked AS (FROM parsed WHERE is_tracked),
dated AS (FROM tracked WHERE day IS NOT NULL),
promos AS (FROM dated WHERE NOT overnight),
placed AS (SELECT *, coalesce(${first_rule(a.zone)}.daypart, '') AS daypart FROM promos a)
