SELECT url, coalesce(arg_max(attempts.etag, fetch_id) FILTER (http_status = 200), any_value(stored.etag)) AS etag,
    arg_max(fetched_at, fetch_id) AS last_update,
    arg_max(fetched_at, fetch_id) FILTER (http_status IN (200, 304)) AS last_success_at,
    count(*) AS attempt_count, count(*) FILTER (http_status NOT IN (200, 304)) AS failure_count
FROM attempts LEFT JOIN stored_sources AS stored USING (url)
GROUP BY url
