WITH ${vendor},
layouts AS (
    SELECT array_to_string(names, chr(9)) AS layout, count(*) AS files,
        min(file_name) AS first_file, bool_or(clashes) AS clashes
    FROM feed_files WHERE NOT ${blank(header)} GROUP BY ALL
)
SELECT layout, files, first_file,
    ARRAY(SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (row_id, file_name) FROM airings) c
          WHERE NOT EXISTS (FROM header_names h
                            WHERE h.file_name = first_file AND h.feed_column = c.column_name)
          ORDER BY 1) AS missing_columns,
    ARRAY(SELECT DISTINCT name FROM header_names h
          WHERE h.file_name = first_file AND feed_column IS NULL ORDER BY 1) AS unknown_names,
    clashes
FROM layouts
