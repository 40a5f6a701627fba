SELECT COLUMNS('^cpe_'),
    arg_max(end_version, (end_place, end_version)) FILTER (start_version IS NULL) AS covering_end_version,
    count(*) AS entry_count
FROM ranges
WHERE stage = 'stored'
GROUP BY ALL
