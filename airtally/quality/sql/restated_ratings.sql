WITH ${vendor},
files AS (
    SELECT file_name, coalesce(f.size_bytes, 0) = h.size_bytes AS same_size
    FROM feed_files f JOIN held_files h USING (file_name) WHERE NOT clashes
),
sides AS (
    SELECT *, false AS is_new FROM airings
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM vendor_rows
),
compared AS (
    SELECT file_name, station, air_date, air_time, product, demo,
        count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
        max(${number(act_ratings)}) FILTER (NOT is_new) AS old_rating,
        max(${number(act_ratings)}) FILTER (is_new) AS new_rating
    FROM sides GROUP BY ALL
)
SELECT compared.*,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'withdrawn'
         ELSE 'restated' END AS change_kind,
    same_size
FROM compared JOIN files USING (file_name)
WHERE old_rows <> new_rows OR old_rating IS DISTINCT FROM new_rating
