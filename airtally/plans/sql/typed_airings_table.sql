WITH ${rows(airings)}
SELECT row_id, file_name, ${typed_columns}, sec AS air_second, monday AS week_start, designation
FROM parsed
