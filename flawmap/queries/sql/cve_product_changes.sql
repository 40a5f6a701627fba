WITH steps AS (
    SELECT item_id, cve_id, entries, lag(entries, 1, []) OVER (PARTITION BY cve_id ORDER BY last_modified) AS earlier
    FROM states
    WHERE unpacked
),
named AS (
    SELECT DISTINCT item_id, entry.cpe_vendor, entry.cpe_product, entry, false AS is_new
    FROM (SELECT item_id, unnest(earlier) AS entry FROM steps)
    UNION ALL
    SELECT DISTINCT item_id, entry.cpe_vendor, entry.cpe_product, entry, true
    FROM (SELECT item_id, unnest(entries) AS entry FROM steps)
),
sides AS (
    SELECT item_id, cpe_vendor, cpe_product,
        list(entry ORDER BY entry) FILTER (NOT is_new) AS before, list(entry ORDER BY entry) FILTER (is_new) AS after
    FROM named
    GROUP BY ALL
)
SELECT item_id, cpe_vendor, cpe_product, cve_id,
    CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM sides JOIN steps USING (item_id)
WHERE before IS DISTINCT FROM after
