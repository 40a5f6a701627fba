SELECT package_id, count(cve_id) AS cve_count, arg_max(cve_id, (published, cve_id)) AS newest_cve_id
FROM packages LEFT JOIN affected_packages USING (package_id)
WHERE cpe_vendor IS NOT NULL AND cpe_product IS NOT NULL AND package_version IS NOT NULL
GROUP BY package_id
