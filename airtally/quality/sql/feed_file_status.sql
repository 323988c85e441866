WITH ${vendor}
SELECT file_name,
    CASE WHEN bytes <= 400 THEN 'too_small' WHEN clashes THEN 'bad_header'
         WHEN f.data_lines = 0 THEN 'empty' ELSE 'ok' END AS file_status,
    f.data_lines,
    (SELECT count(*) FROM loadable_rows r SEMI JOIN tracked_products USING (product)
     WHERE r.file_name = f.file_name) AS tracked_rows
FROM feed_files f
