WITH history AS (
    SELECT cve_id, last_modified, coalesce(fetched_at, '-infinity') AS known_at,
        list_distinct(list_transform(entries, lambda e: [e.cpe_vendor, e.cpe_product])) AS products
    FROM states
    WHERE unpacked
),
mapped AS (
    SELECT package_id, listed_at, [cpe_vendor, cpe_product] AS product
    FROM packages
    WHERE cpe_vendor IS NOT NULL AND cpe_product IS NOT NULL
),
judged AS (
    SELECT package_id, arg_max(list_contains(products, product), last_modified) FILTER (known_at <= listed_at) AS known,
        arg_max(list_contains(products, product), last_modified) AS final
    FROM mapped
    JOIN (SELECT DISTINCT cve_id, unnest(products) AS product FROM history) USING (product)
    JOIN history USING (cve_id)
    GROUP BY package_id, cve_id
)
SELECT package_id, count(*) FILTER (known) AS known_count, count(*) FILTER (final) AS final_count
FROM mapped LEFT JOIN judged USING (package_id)
GROUP BY package_id
