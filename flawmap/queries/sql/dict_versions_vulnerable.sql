WITH releases AS (
    SELECT DISTINCT key, pinned, place
    FROM applications JOIN versions ON version = pinned
    WHERE fetch_id = (SELECT max(fetch_id) FROM cpe_dict_items)
)
SELECT unnest(releases.key), pinned AS release_version, count(entry) AS range_count, count(entry) > 0 AS vulnerable
FROM releases
LEFT JOIN kept_ranges ON stage = 'stored' AND kept_ranges.key = releases.key AND place BETWEEN low AND high
GROUP BY releases.key, pinned
