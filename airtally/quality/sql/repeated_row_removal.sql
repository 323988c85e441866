SELECT min(row_id) AS row_id, arg_min(file_name, row_id) AS file_name,
    * EXCLUDE (row_id, file_name), count(*) AS copies, count(DISTINCT file_name) AS files
FROM airings GROUP BY ALL
