SELECT item_id, cve_id, published, last_modified, match_count, len(list_distinct(entries))::INT AS distinct_count,
    array_to_string(pairs, ',') AS cpe_pairs
FROM copies
WHERE item_id IS NOT NULL
