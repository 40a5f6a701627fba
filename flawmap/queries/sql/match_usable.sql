SELECT item_id, node_pos, match_pos, cve_id, unnest(entry) FROM usable_matches WHERE item_id IS NOT NULL
