WITH stop AS (
    SELECT min(cycle_no) AS faulty FROM (
        SELECT cycle_no FROM feed_files WHERE NOT intact
        UNION ALL SELECT cycle_no FROM items SEMI JOIN item_faults USING (arrival) WHERE NOT unpacked
    )
),
cycles AS (
    SELECT DISTINCT cycle_no,
        CASE WHEN cycle_no > faulty THEN 'not_run' WHEN cycle_no = faulty THEN 'rolled_back'
             ELSE 'committed' END AS outcome
    FROM (SELECT cycle_no, (SELECT faulty FROM stop) AS faulty FROM feed_files)
),
taken AS (
    SELECT cycle_no AS taken_in, pairs, max(last_modified) OVER (
        PARTITION BY cve_id ORDER BY cycle_no NULLS FIRST, arrival
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM copies LEFT JOIN cycles USING (cycle_no)
    WHERE NOT unpacked
    QUALIFY outcome = 'committed' AND coalesce(last_modified > previous, true)
)
SELECT cycle_no, outcome, count(*) FILTER (taken_in = cycle_no) AS accepted_count,
    (SELECT count(*) FROM stored_cves) + count(taken_in) FILTER (previous IS NULL) AS cve_count,
    coalesce(sum(len(pairs)), 0)::BIGINT AS log_count
FROM cycles LEFT JOIN taken ON taken_in <= cycle_no
GROUP BY cycle_no, outcome
