WITH ${rows(airings)}
SELECT monday AS week_start, product, count(*) AS feed_rows,
    count(*) FILTER (received_at > monday + INTERVAL 9 DAY) AS late_rows,
    count(*) FILTER (received_at IS NULL) AS unlisted_rows,
    coalesce(sum(rating) FILTER (received_at > monday + INTERVAL 9 DAY), 0) AS late_trp,
    max(received_at) AS last_received_at
FROM promos LEFT JOIN held_files USING (file_name) GROUP BY monday, product
