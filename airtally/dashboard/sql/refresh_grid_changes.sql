WITH ${merged},
both_runs AS (
    SELECT *, false AS is_later FROM airings
    UNION ALL BY NAME
    SELECT *, true AS is_later FROM merged
),
${rows(both_runs)},
spots AS (
    SELECT station, coalesce(nullif(show_name, ''), 'Unlabelled') AS show_name, is_later,
        day, air_time, product, max(coalesce(seconds, 0)) / 60 AS minutes,
        sum(coalesce(rating, 0)) AS trp
    FROM promos SEMI JOIN roster USING (station) WHERE ${in_week} GROUP BY ALL
)
SELECT station, show_name,
    count(*) FILTER (NOT is_later) AS previous_aired, count(*) FILTER (is_later) AS current_aired,
    sum(if(is_later, 0, minutes)) AS previous_length_min,
    sum(if(is_later, minutes, 0)) AS current_length_min,
    sum(if(is_later, 0, trp)) AS previous_trp, sum(if(is_later, trp, 0)) AS current_trp
FROM spots GROUP BY station, show_name
HAVING previous_aired <> current_aired
    OR abs(current_length_min - previous_length_min) > 1e-6 * greatest(abs(previous_length_min), 1)
    OR abs(current_trp - previous_trp) > 1e-6 * greatest(abs(previous_trp), 1)
