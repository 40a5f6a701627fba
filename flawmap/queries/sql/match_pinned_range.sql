SELECT item_id, node_pos, match_pos,
    pinned AS start_version, pinned AS end_version, false AS start_version_excluded, false AS end_version_excluded
FROM matches
WHERE item_id IS NOT NULL AND supported AND well_formed AND pinned IS NOT NULL
