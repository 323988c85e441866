WITH ${merged},
both_runs AS (
    SELECT *, false AS after_refresh FROM airings
    UNION ALL BY NAME
    SELECT *, true AS after_refresh FROM merged
),
${rows(both_runs)},
earlier AS (FROM promos WHERE ${in_week} AND NOT after_refresh),
later AS (FROM promos WHERE ${in_week} AND after_refresh)
${run_comparison}
