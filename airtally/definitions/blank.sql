(coalesce(${trimmed($1)}, '') = '')
