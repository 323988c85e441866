weeks AS (SELECT DATE '2026-04-20' + 7 * n::INT AS week_start FROM range(8) t(n))
