WITH RECURSIVE holders AS (
    SELECT file_name, list(DISTINCT file_name) OVER (PARTITION BY content) AS files
    FROM (SELECT file_name, [*COLUMNS(* EXCLUDE (row_id, file_name))] AS content FROM airings)
),
links AS (SELECT DISTINCT file_name, unnest(files) AS other FROM holders),
reach AS (
    FROM links
    UNION
    SELECT r.file_name, l.other FROM reach r JOIN links l ON l.file_name = r.other
)
SELECT file_name, min(other) AS group_file, count(*) AS group_files,
    (SELECT count(*) FROM holders h
     WHERE h.file_name = reach.file_name AND len(files) > 1) AS shared_rows
FROM reach GROUP BY file_name
