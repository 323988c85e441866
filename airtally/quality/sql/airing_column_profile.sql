SELECT column_name, count(row_id) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (${trimmed(value)} = '') AS blank_rows,
    count(*) FILTER (${trimmed(value)} NOT IN ('', value)) AS padded_rows,
    count(DISTINCT value) AS distinct_values, max(length(value)) AS max_chars,
    CASE WHEN column_name IN ('air_date', 'week_of')
            THEN count(*) FILTER (NOT ${blank(value)} AND ${date(value)} IS NULL)
         WHEN column_name = 'air_time'
            THEN count(*) FILTER (NOT ${blank(value)} AND ${time(value)} IS NULL)
         WHEN column_name IN ('mkt_rank', 'duration_cml', 'act_ratings', 'act_impression',
                              'air_count')
            THEN count(*) FILTER (NOT ${blank(value)} AND ${number(value)} IS NULL)
    END AS unreadable_rows
FROM (DESCRIBE SELECT * EXCLUDE (row_id, file_name) FROM airings)
LEFT JOIN (
    FROM airings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
) USING (column_name)
GROUP BY column_name
