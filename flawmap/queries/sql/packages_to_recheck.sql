SELECT package_id, repo, count(*) AS update_count
FROM packages JOIN update_log USING (cpe_vendor, cpe_product)
WHERE NOT unpacked
GROUP BY ALL
