SELECT unnest(entry),
    CASE WHEN end_version IS NULL THEN 'no_end' WHEN covered THEN 'covered' ELSE 'kept' END AS verdict,
    count(DISTINCT cve_id) AS cve_count, arg_min(cve_id, (published, cve_id)) AS first_cve_id
FROM ranges
WHERE stage = 'stored'
GROUP BY entry, verdict
