WITH fast AS (
    SELECT *, max(last_modified) OVER (
        PARTITION BY cve_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM copies
    WHERE NOT unpacked AND coalesce(url LIKE '%/cve-modified.json.gz', true)
    QUALIFY url IS NOT NULL AND coalesce(last_modified > previous, true)
)
SELECT cve_id, if(stored.last_modified IS NULL, 'inserted', 'updated') AS change_kind,
    stored.last_modified AS previous_last_modified, max(fast.last_modified) AS last_modified,
    arg_max(match_count, fast.last_modified) AS match_count, count(*) AS accepted_count
FROM fast LEFT JOIN stored_cves AS stored USING (cve_id)
GROUP BY ALL
