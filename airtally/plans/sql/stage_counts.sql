WITH ${reports(airings)}
SELECT 'file' AS stage, file_name, count(*) AS row_count FROM airings GROUP BY file_name
UNION ALL SELECT 'union', NULL, count(*) FROM airings
UNION ALL SELECT 'tracked', NULL, count(*) FROM tracked
UNION ALL SELECT 'in_range', NULL, count(*) FROM dated WHERE ${in_week}
UNION ALL SELECT 'weekly', NULL, count(*) FROM promos WHERE ${in_week}
UNION ALL SELECT 'enriched', NULL, count(*) FROM week_promos
UNION ALL SELECT 'report', NULL, count(*) FROM week_report
