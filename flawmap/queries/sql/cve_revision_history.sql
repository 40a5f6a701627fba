SELECT cve_id, (row_number() OVER history)::INT AS revision_no, last_modified AS valid_from,
    lead(last_modified) OVER history AS valid_to, item_id, match_count
FROM states
WHERE unpacked
WINDOW history AS (PARTITION BY cve_id ORDER BY last_modified)
