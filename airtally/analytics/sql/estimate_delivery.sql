WITH ${rows(airings)},
lines AS (
    SELECT product, estimate, market_code, demo, coalesce(${number(buy_count)}, 0) AS ordered,
        coalesce(units, 0) AS aired, coalesce(${number(est_ratings)}, 0) AS expected,
        coalesce(rating, 0) AS rating
    FROM tracked
)
SELECT product, estimate, market_code, demo, sum(ordered) AS ordered_units,
    sum(aired) AS aired_units, sum(expected) AS expected_trp, sum(rating) AS trp,
    count(*) FILTER (ordered > 0 AND aired = 0) AS missed_rows,
    count(*) FILTER (ordered = 0 AND aired > 0) AS bonus_rows,
    if(expected_trp < 0.000001, NULL, trp / expected_trp) AS delivery_index
FROM lines GROUP BY product, estimate, market_code, demo
