SELECT exposed.* EXCLUDE (highest), fix.listed_at AS fixed_at, fix.package_version AS fixed_version,
    (epoch_us(fix.listed_at) - epoch_us(exposed_at)) // 1000000 AS lag_s
FROM (
    SELECT repo, cpe_vendor, cpe_product, cve_id, min(listed_at) AS exposed_at, max(place) AS highest
    FROM affected_packages JOIN placed_packages USING (package_id, repo)
    GROUP BY ALL
) AS exposed
LEFT JOIN placed_packages AS fix
    ON fix.repo = exposed.repo AND fix.cpe_vendor = exposed.cpe_vendor AND fix.cpe_product = exposed.cpe_product
    AND fix.listed_at > exposed_at AND fix.place > highest
QUALIFY row_number() OVER (
    PARTITION BY exposed.repo, exposed.cpe_vendor, exposed.cpe_product, cve_id ORDER BY fix.listed_at, fix.package_id
) = 1
