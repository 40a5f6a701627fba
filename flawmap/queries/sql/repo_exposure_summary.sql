SELECT repo, count(*) AS package_count, count(*) FILTER (verdict IN ('vulnerable', 'clear')) AS checked_count,
    count(*) FILTER (verdict = 'vulnerable') AS vulnerable_count,
    vulnerable_count / nullif(checked_count, 0) AS vulnerable_share,
    (SELECT count(DISTINCT cve_id) FROM affected_packages WHERE repo = verdicts.repo) AS cve_count
FROM verdicts
WHERE stage = 'stored'
GROUP BY repo
