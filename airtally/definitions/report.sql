-- The station report of the placed promos $1.
SELECT p.air_time, r.roster_rank, r.roster_market, r.station, r.affiliation, r.roster_owner,
    p.agency, p.product, coalesce(p.rating, 0) AS act_ratings, p.demo, p.air_program,
    coalesce(p.viewers, 0) AS act_impression, p.air_isci, p.isci_title, p.daypart,
    coalesce(p.seconds, 0) AS duration_cml, p.day AS air_date, coalesce(p.units, 0) AS air_count,
    p.rtg_source, p.week_of, p.designation, p.air_day, p.show_name, p.weekbreak,
    coalesce(p.day_num, 0) AS day_num, p.demo_order, 0e0 AS day_hh, r.mkt_type, r.sta_type,
    if(p.day_num = 1, coalesce(p.seconds, 0), 0) AS mf_length,
    0e0 AS ad25_54est_rtg_, 0e0 AS hhest_rtg_, 0e0 AS ad25_54est_imp, 0e0 AS hh_ue,
    0e0 AS hhest_imp, 0e0 AS ad25_54ue, 0e0 AS hhest_rtg, 0e0 AS ad25_54est_rtg,
    0e0 AS hh_rtg_f, 0e0 AS ad25_54_rtg_f,
    coalesce(p.viewers, 0) AS timp, coalesce(p.seconds, 0) / 60 AS length_in_min,
    coalesce(p.rating, 0) AS trp
FROM roster r LEFT JOIN (FROM $1) p ON p.station = r.station
