SELECT CASE grouping(cpe_vendor, cpe_product, published_year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'product' WHEN 3 THEN 'vendor' ELSE 'total' END AS grain,
    cpe_vendor, cpe_product, published_year, count(DISTINCT cve_id) AS cve_count, count(*) AS entry_count
FROM (SELECT cve_id, unnest(entry), year(published AT TIME ZONE 'UTC')::INT AS published_year FROM stored_entries)
GROUP BY ROLLUP (cpe_vendor, cpe_product, published_year)
