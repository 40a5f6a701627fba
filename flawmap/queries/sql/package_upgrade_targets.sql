WITH offers AS (
    SELECT cpe_vendor, cpe_product, place, min(package_version) AS version, count(DISTINCT repo) AS repos
    FROM verdicts
    WHERE stage = 'stored' AND verdict = 'clear'
    GROUP BY ALL
)
SELECT package_id, arg_min(version, offers.place) AS target_version,
    coalesce(arg_min(repos, offers.place), 0) AS repo_count
FROM verdicts LEFT JOIN offers
    ON offers.cpe_vendor = verdicts.cpe_vendor AND offers.cpe_product = verdicts.cpe_product
    AND offers.place > verdicts.place
WHERE stage = 'stored' AND verdict = 'vulnerable'
GROUP BY package_id
