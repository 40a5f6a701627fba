SELECT entry.cpe_vendor, entry.cpe_product, (last_modified AT TIME ZONE 'UTC')::DATE AS activity_date,
    count(DISTINCT (cve_id, last_modified)) AS revision_count, count(DISTINCT cve_id) AS cve_count
FROM (SELECT cve_id, last_modified, unnest(entries) AS entry FROM copies WHERE item_id IS NOT NULL)
GROUP BY ALL
