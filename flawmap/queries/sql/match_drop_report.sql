SELECT assigner, CASE
        WHEN arrival IN (SELECT arrival FROM item_faults) THEN 'invalid_item'
        WHEN child_pos > 0 THEN 'nested'
        WHEN NOT supported THEN 'not_or'
        WHEN NOT vulnerable THEN 'not_vulnerable'
        WHEN f[6] = '-' THEN 'no_version'
        WHEN NOT wanted THEN 'other_platform'
        ELSE 'usable' END AS outcome,
    count(*) AS entry_count, count(DISTINCT items.cve_id) AS cve_count
FROM matches JOIN items USING (arrival)
WHERE unpacked
GROUP BY assigner, outcome
