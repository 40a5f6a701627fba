SELECT cve_id, published, last_modified, matches_json, array_to_string(pairs, ',') AS cpe_pairs
FROM written_winners
WHERE NOT unpacked
