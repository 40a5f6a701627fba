SELECT item_id, node_pos, match_pos, cve_id, vulnerable, cpe23_uri,
    version_start_including, version_start_excluding, version_end_including, version_end_excluding
FROM raw_matches
WHERE item_id IS NOT NULL AND child_pos = 0 AND node_operator = 'OR'
