(CASE WHEN regexp_full_match($1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       AND isfinite(TRY_CAST($1 AS DOUBLE))
      THEN TRY_CAST($1 AS DOUBLE) END)
