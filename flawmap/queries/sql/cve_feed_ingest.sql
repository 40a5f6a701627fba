SELECT cve_id, published, last_modified, match_count, array_to_string(pairs, ',') AS cpe_pairs, file_id, item_pos
FROM winners
WHERE NOT unpacked
