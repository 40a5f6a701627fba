SELECT fetch_id, url, fetched_at, attempts.etag,
    coalesce(lag(attempts.etag IGNORE NULLS) OVER (PARTITION BY url ORDER BY fetch_id), stored.etag) AS known_etag
FROM attempts LEFT JOIN stored_sources AS stored USING (url)
WHERE http_status = 200
QUALIFY attempts.etag IS NULL OR attempts.etag IS DISTINCT FROM known_etag
