SELECT cve_id, last_modified, min(fetched_at) FILTER (tier = 'slow') AS first_slow_at,
    min(fetched_at) FILTER (tier = 'fast') AS first_fast_at, if(first_fast_at IS NULL, 'missed', 'late') AS gap_kind
FROM valid_items JOIN feed_labels ON file_name = split_part(url, '/', -1)
WHERE unpacked AND last_modified >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
GROUP BY cve_id, last_modified
HAVING first_slow_at IS NOT NULL AND (first_fast_at IS NULL OR first_fast_at > first_slow_at)
