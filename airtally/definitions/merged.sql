-- The airings after the vendor's latest deliveries replaced their files.
${vendor},
fetched AS (
    FROM feed_files f
    WHERE in_latest_batch AND NOT EXISTS (
        FROM held_files h
        WHERE h.file_name = f.file_name AND h.size_bytes = coalesce(f.size_bytes, 0))
),
refreshed AS (
    SELECT * EXCLUDE (row_id) FROM airings ANTI JOIN fetched USING (file_name)
    UNION ALL
    SELECT * EXCLUDE (act_rating_disply, national_mkt_count, national_mkt_min,
                      act_impression_display, report_flag)
    FROM loadable_rows SEMI JOIN fetched USING (file_name)
),
set_aside AS (
    SELECT file_name
    FROM (SELECT file_name, count(*) AS n FROM refreshed GROUP BY ALL)
    LEFT JOIN fetched f USING (file_name) LEFT JOIN held_files h USING (file_name)
    WHERE n = 1 AND coalesce(f.bytes, h.size_bytes) <= 500
),
merged AS (FROM refreshed ANTI JOIN set_aside USING (file_name))
