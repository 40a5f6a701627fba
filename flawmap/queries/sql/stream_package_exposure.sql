WITH terms AS (
    -- A copy holds its CVE's row from its fetch until the first fetch of a better one.
    SELECT entries, since, coalesce(min(since) OVER better, 'infinity') AS until
    FROM (SELECT *, coalesce(fetched_at, '-infinity') AS since FROM copies WHERE unpacked)
    WINDOW better AS (
        PARTITION BY cve_id ORDER BY last_modified DESC, arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), exposures AS (
    SELECT DISTINCT package_id, repo, listed_at, greatest(since, listed_at) AS since, until
    FROM (SELECT since, until, unnest(entries, recursive := true) FROM terms)
    JOIN placed_packages AS p USING (cpe_vendor, cpe_product)
    LEFT JOIN versions AS first ON first.version = start_version
    JOIN versions AS last ON last.version = end_version
    WHERE greatest(since, listed_at) < until
        AND p.place >= coalesce(first.place + if(start_version_excluded, 0.25, 0), 0)
        AND p.place <= last.place - if(end_version_excluded, 0.25, 0)
), periods AS (
    SELECT *, count_if(after_gap) OVER (PARTITION BY package_id ORDER BY since, until) AS period
    FROM (
        SELECT *, coalesce(since > max(until) OVER earlier, true) AS after_gap
        FROM exposures
        WINDOW earlier AS (
            PARTITION BY package_id ORDER BY since, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
)
SELECT package_id, min(since) AS raised_at, repo, nullif(max(until), 'infinity') AS cleared_at,
    if(min(since) = listed_at, 'listed', 'cve_change') AS cause
FROM periods
GROUP BY package_id, repo, listed_at, period
