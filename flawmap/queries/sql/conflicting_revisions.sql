SELECT cve_id, last_modified, count(*) AS copy_count,
    count(DISTINCT list_sort(list_distinct(entries))) AS content_count, bool_or(item_id IS NULL) AS in_stored
FROM copies
WHERE unpacked
GROUP BY ALL
HAVING content_count > 1
