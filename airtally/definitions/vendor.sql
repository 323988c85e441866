-- The vendor's feed files, their data lines, and those lines as rows.
spellings AS (
    FROM (VALUES
        ('agency', ['Agency']),
        ('advertiser', ['Advertiser']),
        ('product', ['Product']),
        ('estimate', ['Estimate']),
        ('market_code', ['Market Code', 'MarketCode']),
        ('mkt_rank', ['Market Rank', 'MktRank']),
        ('market', ['Market']),
        ('network', ['Network']),
        ('station', ['Station']),
        ('medium', ['Media Type', 'Medium']),
        ('week_of', ['Week Of', 'WeekOf']),
        ('demo_order', ['Type of Demographic', 'DemoOrder']),
        ('demo', ['Demographic', 'demo']),
        ('buy_rotation', ['Buy Rotation', 'BuyRotation']),
        ('buy_fm_to', ['Buy Time Period', 'BuyFm-To']),
        ('buy_pgm_name', ['Buy Prg Name', 'BuyPgmName']),
        ('length_of_spot', ['Spot Length', 'LengthOfSpot']),
        ('buy_commercial', ['ISCI in Buy', 'BuyCommercial']),
        ('buy_daypart', ['Buy Dayprt', 'BuyDayPart']),
        ('air_date', ['Air Date', 'AirDate']),
        ('air_day', ['Air Day', 'AirDay']),
        ('air_time', ['Air Time', 'AirTime']),
        ('duration_cml', ['ISCI Length', 'DurationCml']),
        ('air_isci', ['Air ISCI', 'AirISCI']),
        ('isci_title', ['Cmml Title', 'ISCI/ADID Title']),
        ('air_program', ['Aired Prg Name', 'AirProgram']),
        ('est_ratings', ['Est Ratings', 'EstRatings']),
        ('act_ratings', ['Act Ratings', 'ActRatings']),
        ('act_impression', ['Act Impression', 'ActImpression']),
        ('rtg_source', ['Rtg Source', 'RtgSource']),
        ('buy_count', ['Buy Count', 'BuyCount']),
        ('air_count', ['Air Count', 'AirCount']),
        ('air_detected_event', ['Air Detected Event', 'AirDetectedEvent']),
        ('act_rating_disply', ['ActRatingDisply']),
        ('national_mkt_count', ['NationalMktCount']),
        ('national_mkt_min', ['NationalMktMin']),
        ('act_impression_display', ['ActImpressionDisplay']),
        ('report_flag', ['ReportFlag'])
    ) t(feed_column, headers)
),
bodies AS (
    SELECT *, strlen(body) AS bytes,
        regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines,
        epoch_us(coalesce(modified_at, TIMESTAMP '1970-01-01')) AS modified
    FROM drop_files WHERE file_name GLOB 'S_All_6_*.txt'
),
named_files AS (
    SELECT *, list_transform(${fields(lines[1])}, lambda n: coalesce(${trimmed(n)}, '')) AS names
    FROM bodies
),
header_names AS (
    SELECT file_name, name, position, feed_column
    FROM (SELECT file_name, unnest(names) AS name, generate_subscripts(names, 1) AS position
          FROM named_files)
    LEFT JOIN spellings ON list_contains(headers, name)
),
data_lines AS (
    SELECT *, ${fields(line)} AS fields
    FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
          FROM bodies)
    WHERE line_number > 1 AND NOT ${blank(line)}
),
feed_files AS (
    SELECT file_name, size_bytes, modified_at, bytes, names, lines[1] AS header,
        modified >= max(modified) OVER () - 86400000000 AS in_latest_batch,
        (SELECT count(*) > count(DISTINCT name) OR count(feed_column) > count(DISTINCT feed_column)
         FROM header_names h WHERE h.file_name = f.file_name) AS clashes,
        (SELECT count(*) FROM data_lines l WHERE l.file_name = f.file_name) AS data_lines
    FROM named_files f
),
cells AS (
    SELECT l.file_name, l.line_number, s.feed_column,
        if(h.position IS NULL, '', l.fields[h.position]) AS value
    FROM data_lines l JOIN spellings s ON true
    LEFT JOIN header_names h ON h.file_name = l.file_name AND h.feed_column = s.feed_column
),
vendor_rows AS (
    SELECT * EXCLUDE (line_number)
    FROM cells PIVOT (first(value) FOR feed_column IN (
        agency, advertiser, product, estimate, market_code, mkt_rank, market, network,
        station, medium, week_of, demo_order, demo, buy_rotation, buy_fm_to, buy_pgm_name,
        length_of_spot, buy_commercial, buy_daypart, air_date, air_day, air_time,
        duration_cml, air_isci, isci_title, air_program, est_ratings, act_ratings,
        act_impression, rtg_source, buy_count, air_count, air_detected_event,
        act_rating_disply, national_mkt_count, national_mkt_min, act_impression_display,
        report_flag
    ))
),
loadable_rows AS (
    FROM vendor_rows
    WHERE file_name IN (SELECT file_name FROM feed_files WHERE bytes > 400 AND NOT clashes)
)
