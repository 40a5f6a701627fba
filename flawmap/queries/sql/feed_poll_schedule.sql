SELECT cycle_no, url, (row_number() OVER (PARTITION BY cycle_no ORDER BY place))::INT AS poll_no, last_update
FROM (
    SELECT listed.*, coalesce(checks.fetched_at, stored_sources.last_update) AS last_update
    FROM (
        SELECT cycle_no, clock, 'https://feeds.example/' || unnest(paths) AS url, generate_subscripts(paths, 1) AS place
        FROM (
            SELECT *, list_transform(
                range(2002, year(clock AT TIME ZONE 'UTC') + 1), lambda y: 'cve/cve-' || y || '.json.gz'
            ) || ['cve/cve-modified.json.gz', 'cpe/cpe-dictionary.xml.gz'] AS paths
            FROM (SELECT cycle_no, max(fetched_at) AS clock FROM attempts GROUP BY cycle_no)
        )
    ) AS listed
    ASOF LEFT JOIN (
        SELECT DISTINCT url, cycle_no,
            arg_max(fetched_at, fetch_id) OVER (PARTITION BY url ORDER BY cycle_no) AS fetched_at
        FROM attempts
    ) AS checks ON checks.url = listed.url AND checks.cycle_no < listed.cycle_no
    LEFT JOIN stored_sources ON stored_sources.url = listed.url
)
WHERE coalesce(epoch_us(clock) - epoch_us(last_update) >= if(url LIKE '%modified%', 600, 86400) * 1e6, true)
