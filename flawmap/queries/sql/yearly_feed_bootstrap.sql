WITH yearly AS (SELECT '%/' || file_name AS pattern, feed_rank AS feed_year FROM feed_labels WHERE tier = 'slow'),
taken AS (
    SELECT feed_year, last_modified = max(last_modified) OVER (PARTITION BY cve_id) AS wins
    FROM valid_items JOIN yearly ON url LIKE pattern
    WHERE NOT unpacked
    QUALIFY coalesce(last_modified > max(last_modified) OVER (
        PARTITION BY cve_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT feed_year, count(file_id) AS file_count, coalesce(sum(len(records)), 0)::BIGINT AS item_count,
    (SELECT count(*) FROM taken WHERE taken.feed_year = yearly.feed_year) AS accepted_count,
    (SELECT count(*) FROM taken WHERE taken.feed_year = yearly.feed_year AND wins) AS cve_count
FROM yearly LEFT JOIN feed_files ON url LIKE pattern
GROUP BY feed_year
