SELECT cpe_vendor, cpe_product, count(*) AS cve_count, max(last_modified) AS last_modified,
    cpe_vendor IN (SELECT cpe_vendor FROM stored_dictionary) AS vendor_known
FROM stored_products ANTI JOIN stored_dictionary USING (cpe_vendor, cpe_product)
GROUP BY cpe_vendor, cpe_product
