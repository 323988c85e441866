WITH ${rows(airings)}
SELECT row_id, zone AS time_zone, sec AS air_second, rule.line_no AS rule_line_no,
    coalesce(rule.daypart, '') AS daypart,
    CASE WHEN rule IS NOT NULL THEN 'matched' WHEN sec IS NULL THEN 'no_time'
         WHEN zone IS NULL THEN 'no_zone'
         WHEN NOT EXISTS (FROM rules r WHERE r.network = a.network AND r.time_zone = a.zone
                          AND r.air_day = a.air_day) THEN 'no_rules'
         ELSE 'gap' END AS outcome
FROM (SELECT *, ${first_rule(a.zone)} AS rule FROM parsed a) a
