WITH ${rows(airings)},
later AS (FROM promos WHERE ${in_season}),
earlier AS (
    FROM later WHERE product IN (SELECT product FROM tracked_products WHERE added_on < '2026-06-08')
)
${run_comparison}
