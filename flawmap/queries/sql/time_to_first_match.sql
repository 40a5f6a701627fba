WITH cves AS (
    SELECT arg_min_null(assigner, arrival) AS assigner, arg_min(published, arrival) AS first_published,
        (epoch_us(min(last_modified) FILTER (match_count > 0)) - epoch_us(first_published)) // 60000000 AS minutes
    FROM copies
    WHERE item_id IS NOT NULL
    GROUP BY cve_id
)
SELECT assigner, count(*) AS cve_count, count(wait) AS matched_count,
    median(wait)::DOUBLE AS median_minutes, max(wait) AS max_minutes
FROM (SELECT *, if(minutes < 0, 0, minutes) AS wait FROM cves)
WHERE first_published >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
GROUP BY assigner
