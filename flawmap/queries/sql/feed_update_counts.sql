WITH counted AS (
    SELECT fetch_id, url, cycle_no, if(url LIKE '%.xml.gz',
        (SELECT count(DISTINCT key) FROM applications WHERE fetch_id = attempts.fetch_id),
        (SELECT count(*) FROM accepted WHERE unpacked AND fetch_id = attempts.fetch_id)) AS num_updates
    FROM attempts
)
SELECT *, num_updates > 0 AS updated,
    bool_or(num_updates > 0 AND url NOT LIKE '%.xml.gz') OVER (PARTITION BY cycle_no) AS had_cve_updates
FROM counted
