WITH latest AS (
    SELECT cve_id, first(arrival ORDER BY last_modified DESC, arrival) AS arrival
    FROM valid_items WHERE unpacked GROUP BY cve_id
),
hits AS (
    SELECT arrival, node_pos, child_pos, repo, count(DISTINCT match_pos) AS holding
    FROM matches
    SEMI JOIN latest USING (arrival)
    LEFT JOIN versions AS first ON first.version = entry.start_version
    LEFT JOIN versions AS last ON last.version = entry.end_version
    JOIN placed_packages AS p ON p.cpe_vendor = entry.cpe_vendor AND p.cpe_product = entry.cpe_product
    WHERE well_formed AND p.place IS NOT NULL
        AND coalesce(p.place >= first.place + entry.start_version_excluded::INT, true)
        AND coalesce(p.place <= last.place - entry.end_version_excluded::INT, true)
    GROUP BY ALL
),
own AS (
    SELECT cve_id, node_pos, child_pos, repo, node_operator, negate IS true AS negated,
        coalesce(len(cpe_match), 0) AS operands, coalesce(holding, 0) AS holding
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT repo) FROM packages)) AS repo
        FROM all_nodes SEMI JOIN latest USING (arrival)
    )
    LEFT JOIN hits USING (arrival, node_pos, child_pos, repo)
),
children AS (
    SELECT cve_id, node_pos, repo, count(*) FILTER (child_pos > 0) AS children, count(*) FILTER (
        child_pos > 0 AND negated != (holding > 0 AND (node_operator IS DISTINCT FROM 'AND' OR holding = operands))
    ) AS holding_children
    FROM own
    GROUP BY ALL
),
repos AS (
    SELECT cve_id, repo, coalesce(bool_or(node_operator = 'OR' AND holding > 0), false) AS revealed,
        bool_or(negated != (holding + holding_children > 0 AND (
            node_operator IS DISTINCT FROM 'AND' OR holding + holding_children = operands + children))) AS exposed
    FROM own JOIN children USING (cve_id, node_pos, repo)
    WHERE child_pos = 0
    GROUP BY ALL
)
SELECT cve_id, count(*) FILTER (exposed) AS repo_count, count(*) FILTER (exposed AND NOT revealed) AS missed_count
FROM latest LEFT JOIN repos USING (cve_id)
GROUP BY cve_id
