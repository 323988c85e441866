WITH ${vendor}
SELECT file_name, line_number, len(names)::INT AS header_fields, len(fields)::INT AS line_fields,
    line AS line_text
FROM data_lines JOIN feed_files USING (file_name) WHERE len(names) <> len(fields)
