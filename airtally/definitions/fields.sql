list_transform(
    regexp_extract_all($1 || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
    lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
)
