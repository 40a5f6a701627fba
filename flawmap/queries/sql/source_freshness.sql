SELECT url, etag, (epoch_us(TIMESTAMPTZ '2024-12-01 00:00:00+00') - epoch_us(last_update)) / 1e6 AS age_s,
    coalesce(greatest(period_s - age_s, 0), 0) AS remaining_s, remaining_s = 0 AS due
FROM (SELECT url FROM fetch_log UNION SELECT url FROM stored_sources)
JOIN feed_labels ON file_name = split_part(url, '/', -1) AND feed_rank != 2025
LEFT JOIN stored_sources USING (url)
