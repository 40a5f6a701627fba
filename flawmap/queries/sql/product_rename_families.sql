WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([old.f[4:5], new.f[4:5]]) AS product, unnest([new.f[4:5], old.f[4:5]]) AS other
    FROM successors JOIN names AS old USING (cpe_name) JOIN names AS new ON new.cpe_name = successor
    WHERE old.well_formed AND new.well_formed AND old.f[4:5] != new.f[4:5]
),
relatives AS (
    SELECT product, product AS relative FROM links
    UNION SELECT relatives.product, other FROM relatives JOIN links ON links.product = relative
)
SELECT product[1] AS cpe_vendor, product[2] AS cpe_product, min(array_to_string(relative, ':')) AS family_id,
    count(DISTINCT relative) AS family_size, count(DISTINCT cve_id) AS family_cve_count
FROM relatives LEFT JOIN stored_products AS filed ON relative = [filed.cpe_vendor, filed.cpe_product]
GROUP BY product
