-- The feed columns of a parsed row, with date and measures typed.
agency, advertiser, product, estimate, market_code, rank AS mkt_rank, market, network, station,
medium, week_of, demo_order, demo, buy_rotation, buy_fm_to, buy_pgm_name, length_of_spot,
buy_commercial, buy_daypart, day AS air_date, air_day, air_time, seconds AS duration_cml, air_isci,
isci_title, air_program, est_ratings, rating AS act_ratings, viewers AS act_impression, rtg_source,
buy_count, units AS air_count, air_detected_event
