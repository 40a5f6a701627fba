SELECT cve_id, published, last_modified, match_count, array_to_string(pairs, ',') AS cpe_pairs, item_id
FROM winners
WHERE unpacked
