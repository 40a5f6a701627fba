SELECT cpe_vendor, cpe_product, count(DISTINCT cve_id) FILTER (end_version IS NULL) AS cve_count,
    bool_or(end_version IS NULL AND start_version IS NULL) AS all_versions,
    arg_min(start_version, (start_place, start_version)) FILTER (end_version IS NULL) AS lowest_start,
    bool_or(end_version IS NOT NULL) AS in_range_table
FROM ranges
WHERE stage = 'stored'
GROUP BY ALL
HAVING cve_count > 0
