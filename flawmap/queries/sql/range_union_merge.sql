WITH members AS (
    SELECT DISTINCT * EXCLUDE (cve_id, published, entry_pos) FROM ranges WHERE stage = 'stored' AND low <= high
),
-- A group begins at each lower bound that no range starting further down overlaps or meets.
beginnings AS (
    SELECT DISTINCT key, low AS beginning
    FROM members AS this
    WHERE NOT EXISTS (FROM members WHERE key = this.key AND low < this.low AND high + 0.25 >= this.low)
)
SELECT * EXCLUDE (beginning) FROM (
    SELECT COLUMNS('^cpe_'), beginning,
        first(start_version ORDER BY start_place NULLS FIRST, start_version) AS start_version,
        first(end_version ORDER BY end_place DESC, end_version) AS end_version,
        min(low) % 1 != 0 AS start_version_excluded, max(high) % 1 != 0 AS end_version_excluded,
        count(*) AS range_count
    FROM members ASOF JOIN beginnings ON members.key = beginnings.key AND low >= beginning
    GROUP BY ALL
)
