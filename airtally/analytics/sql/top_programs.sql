WITH ${rows(airings)},
totals AS (
    SELECT product, ${trimmed(air_program)} AS program,
        count(DISTINCT (station, day, air_time)) AS spots,
        round(sum(coalesce(viewers, 0)), 2) AS hh_timp
    FROM promos WHERE demo = 'HH' AND NOT ${blank(air_program)} GROUP BY ALL
)
SELECT product,
    row_number() OVER (PARTITION BY product ORDER BY hh_timp DESC, program)::INT AS program_rank,
    program AS air_program, spots, hh_timp
FROM totals QUALIFY program_rank <= 10
