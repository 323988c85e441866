'' AS act_rating_disply, '' AS national_mkt_count, '' AS national_mkt_min,
'' AS act_impression_display, '' AS report_flag
