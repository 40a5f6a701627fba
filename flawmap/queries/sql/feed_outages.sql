WITH ordered AS (
    SELECT *, http_status NOT IN (200, 304) AS failed, lead(fetched_at) OVER feed AS next_at,
        row_number() OVER feed - row_number() OVER (PARTITION BY url, failed ORDER BY fetch_id) AS run
    FROM attempts
    WINDOW feed AS (PARTITION BY url ORDER BY fetch_id)
)
SELECT min(fetch_id) AS first_fetch_id, url, arg_min(fetched_at, fetch_id) AS started_at, count(*) AS failure_count,
    arg_max(http_status, fetch_id) AS last_status, arg_max_null(next_at, fetch_id) AS recovered_at
FROM ordered
WHERE failed
GROUP BY url, run
