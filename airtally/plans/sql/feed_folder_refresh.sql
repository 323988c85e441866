WITH ${merged}
SELECT file_name,
    CASE WHEN n.bytes IS NOT NULL THEN if(h.size_bytes IS NULL, 'added', 'replaced')
         WHEN f.in_latest_batch THEN 'unchanged'
         WHEN f.bytes IS NOT NULL THEN 'old' ELSE 'held_only' END AS outcome,
    coalesce(n.bytes, h.size_bytes) AS final_bytes,
    coalesce(n.data_lines, h.held_rows) AS final_rows,
    coalesce(final_bytes > 500 OR final_rows > 1, false) AS kept
FROM feed_files f
LEFT JOIN fetched n USING (file_name)
FULL JOIN (SELECT *, (SELECT count(*) FROM airings a WHERE a.file_name = h.file_name) AS held_rows
           FROM held_files h) h USING (file_name)
