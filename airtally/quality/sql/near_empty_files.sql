WITH ${vendor},
files AS (
    SELECT 'drop' AS folder, file_name, bytes AS file_bytes, data_lines FROM feed_files
    UNION ALL
    SELECT 'held', file_name, size_bytes,
        (SELECT count(*) FROM airings a WHERE a.file_name = h.file_name)
    FROM held_files h WHERE file_name GLOB 'S_All_6_*.txt'
)
SELECT *, data_lines = 1 AS loses_data FROM files WHERE file_bytes <= 500 AND data_lines <= 1
