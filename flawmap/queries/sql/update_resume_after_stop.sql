SELECT url,
    coalesce(total_updates, 0) + (SELECT count(*) FROM accepted WHERE NOT unpacked AND url = feed.url) AS total_updates,
    (SELECT count(*) FROM update_log WHERE NOT unpacked AND url = feed.url) AS log_count,
    (SELECT count(*) FROM winners WHERE NOT unpacked AND url = feed.url) AS cve_count
FROM (SELECT DISTINCT url FROM feed_files) AS feed LEFT JOIN stored_sources USING (url)
