-- Report rows per product, for the promos in the tables "earlier" and "later".
SELECT product, count(*) FILTER (NOT is_later) AS previous_rows,
    count(*) FILTER (is_later) AS current_rows, current_rows - previous_rows AS row_change,
    CASE WHEN previous_rows = 0 THEN 'new' WHEN current_rows = 0 THEN 'gone'
         WHEN row_change = 0 THEN 'same' ELSE 'changed' END AS verdict
FROM (
    SELECT product, false AS is_later FROM roster LEFT JOIN earlier USING (station)
    UNION ALL
    SELECT product, true FROM roster LEFT JOIN later USING (station)
)
GROUP BY product
