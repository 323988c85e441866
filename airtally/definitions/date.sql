(CASE WHEN regexp_full_match(${trimmed($1)}, '\d{1,2}/\d{1,2}/\d{4}') AND $1 NOT LIKE '%/0000%'
      THEN try_strptime(${trimmed($1)}, '%m/%d/%Y')::DATE END)
