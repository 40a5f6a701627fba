WITH snapshots AS (
    SELECT fetch_id, lag(fetch_id) OVER (ORDER BY fetch_id) AS previous
    FROM (SELECT DISTINCT fetch_id FROM cpe_dict_items)
),
after AS (SELECT fetch_id, key FROM applications),
before AS (
    SELECT snapshots.fetch_id, key FROM snapshots JOIN applications ON applications.fetch_id = previous
    UNION ALL SELECT fetch_id, stored_dictionary FROM snapshots JOIN stored_dictionary ON previous IS NULL
)
SELECT fetch_id, unnest(key), 'added' AS change_kind FROM (FROM after EXCEPT FROM before)
UNION ALL SELECT fetch_id, unnest(key), 'removed' FROM (FROM before EXCEPT FROM after)
