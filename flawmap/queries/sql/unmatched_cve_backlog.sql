WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS day FROM cve_items)
),
dated AS (SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS day FROM states WHERE unpacked),
shown AS (
    SELECT report_date, cve_id, arg_max(match_count, last_modified) AS entry_count,
        bool_or(day = report_date) AS changed
    FROM days LEFT JOIN dated ON coalesce(day, DATE '-infinity') <= report_date
    GROUP BY ALL
)
SELECT report_date, count(cve_id) AS cve_count, count(*) FILTER (entry_count = 0) AS unmatched_count,
    count(*) FILTER (changed) AS changed_count
FROM shown
GROUP BY report_date
