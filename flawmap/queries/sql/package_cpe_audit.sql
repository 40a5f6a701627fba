WITH known AS (
    SELECT [cpe_vendor, cpe_product] AS product, true AS in_cves FROM stored_products
    UNION SELECT [cpe_vendor, cpe_product], false FROM stored_dictionary
),
folded AS (
    SELECT *, list_transform(product, lambda name:
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS plain
    FROM (
        FROM known
        UNION ALL BY NAME
        SELECT [cpe_vendor, cpe_product] AS product, count(*) AS package_count
        FROM packages
        WHERE cpe_vendor IS NOT NULL AND cpe_product IS NOT NULL
        GROUP BY ALL
    )
)
SELECT product[1] AS cpe_vendor, product[2] AS cpe_product, package_count, CASE
    WHEN product IN (SELECT product FROM known WHERE in_cves) THEN 'has_cves'
    WHEN product IN (SELECT product FROM known) THEN 'dictionary_only'
    WHEN plain IN (SELECT plain FROM folded WHERE package_count IS NULL) THEN 'misspelled'
    ELSE 'unknown' END AS verdict
FROM folded
WHERE package_count IS NOT NULL
