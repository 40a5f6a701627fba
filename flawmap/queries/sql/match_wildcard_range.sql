SELECT item_id, node_pos, match_pos,
    entry.start_version, entry.end_version, entry.start_version_excluded, entry.end_version_excluded
FROM matches
WHERE item_id IS NOT NULL AND supported AND well_formed AND f[6] = '*'
