SELECT DISTINCT cpe_vendor, cpe_product, package_version,
    (dense_rank() OVER (PARTITION BY cpe_vendor, cpe_product ORDER BY place))::INT AS version_rank
FROM placed_packages
WHERE cpe_vendor IS NOT NULL AND cpe_product IS NOT NULL AND package_version IS NOT NULL
