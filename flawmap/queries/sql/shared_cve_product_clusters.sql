WITH RECURSIVE named AS (SELECT cve_id, [cpe_vendor, cpe_product] AS product FROM stored_products),
links AS (
    SELECT a.product, b.product AS other
    FROM named AS a JOIN named AS b USING (cve_id)
    GROUP BY ALL
    HAVING count(*) >= 2
),
relatives AS (
    SELECT product, product AS relative FROM named
    UNION SELECT relatives.product, other FROM relatives JOIN links ON links.product = relative
)
SELECT product[1] AS cpe_vendor, product[2] AS cpe_product, min(array_to_string(relative, ':')) AS cluster_id,
    count(*) AS cluster_size
FROM relatives
GROUP BY product
