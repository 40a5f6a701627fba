SELECT item_id, node_pos, match_pos,
    CASE f[6] WHEN '*' THEN 'wildcard' WHEN '-' THEN 'not_applicable' ELSE 'pinned' END AS range_kind,
    entry.start_version, entry.end_version, entry.start_version_excluded, entry.end_version_excluded
FROM matches
WHERE item_id IS NOT NULL AND supported AND well_formed
