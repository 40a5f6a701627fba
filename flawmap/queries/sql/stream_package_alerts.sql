SELECT package_id, repo, package_name, package_version, listed_at, range_count
FROM verdicts
WHERE stage = 'stored' AND verdict = 'vulnerable'
