-- The terms that the statements in this folder share. A `key` is a struct of the eight product key fields,
-- and an `entry` one of those and the four range fields.
WITH RECURSIVE
attempts AS (SELECT DISTINCT * FROM fetch_log),
packages AS (SELECT DISTINCT * FROM package_versions),

feed_labels AS (
    SELECT 'cve-' || year || '.json.gz' AS file_name, 'slow' AS tier, 86400 AS period_s, year::INT AS feed_rank
    FROM range(2002, 2026) AS years (year)
    UNION ALL SELECT 'cve-modified.json.gz', 'fast', 600, 10000
    UNION ALL SELECT 'cpe-dictionary.xml.gz', 'dict', 86400, 10001
),

feed_files AS (
    SELECT * EXCLUDE (body, document), coalesce(json_type(document, '$.CVE_Items') = 'ARRAY', false) AS intact,
        CASE WHEN intact THEN json_extract(document, '$.CVE_Items[*]') END AS records
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM cve_feed_files)
),
file_items AS (
    SELECT file_id, item_pos, fetch_id, cycle_no, url, fetched_at,
        record ->> '$.cve.CVE_data_meta.ID' AS cve_id,
        record ->> '$.publishedDate' AS published_date,
        record ->> '$.lastModifiedDate' AS last_modified_date,
        list_transform((record -> '$.configurations.nodes')::JSON[], lambda node: {
            node_operator: node ->> 'operator',
            cpe_match: list_transform((node -> 'cpe_match')::JSON[], lambda raw: {
                vulnerable: (raw ->> 'vulnerable')::BOOLEAN,
                cpe23_uri: raw ->> 'cpe23Uri',
                version_start_including: raw ->> 'versionStartIncluding',
                version_start_excluding: raw ->> 'versionStartExcluding',
                version_end_including: raw ->> 'versionEndIncluding',
                version_end_excluding: raw ->> 'versionEndExcluding'})}) AS nodes
    FROM (SELECT *, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS item_pos FROM feed_files)
),

-- The items of both kinds of snapshot. `arrival` identifies an item; its first element tells the kinds apart.
items AS (
    SELECT *,
        CASE WHEN regexp_full_match(published_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ')
            THEN try_strptime(published_date, '%Y-%m-%dT%H:%MZ') AT TIME ZONE 'UTC' END AS published,
        CASE WHEN regexp_full_match(last_modified_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ')
            THEN try_strptime(last_modified_date, '%Y-%m-%dT%H:%MZ') AT TIME ZONE 'UTC' END AS last_modified
    FROM (
        SELECT DISTINCT true AS unpacked, [0, fetch_id, item_id] AS arrival, * FROM cve_items
        UNION ALL BY NAME
        SELECT false AS unpacked, [1, fetch_id, file_id, item_pos] AS arrival, * FROM file_items
    )
),
top_nodes AS (
    SELECT arrival, item_id, cve_id, unnest(nodes) AS node, (generate_subscripts(nodes, 1) - 1)::INT AS node_pos
    FROM items
),
-- child_pos is 0 for a top-level node itself.
all_nodes AS (
    SELECT * EXCLUDE (node), 0 AS child_pos, node.node_operator, node.negate, node.cpe_match FROM top_nodes
    UNION ALL
    SELECT * EXCLUDE (node, child), child.node_operator, child.negate, child.cpe_match
    FROM (SELECT *, generate_subscripts(node.children, 1) AS child_pos, unnest(node.children) AS child FROM top_nodes)
),
raw_matches AS (
    SELECT * EXCLUDE (cpe_match), (generate_subscripts(cpe_match, 1) - 1)::INT AS match_pos,
        unnest(cpe_match, recursive := true)
    FROM all_nodes
),

dictionary_entries AS (SELECT DISTINCT *, cpe23_items[1] AS item FROM cpe_dict_items),
successors AS (
    SELECT fetch_id, cpe_name, unnest(deprecation.deprecated_by).cpe_name AS successor
    FROM (SELECT fetch_id, item.cpe_name, unnest(item.deprecations) AS deprecation FROM dictionary_entries)
),

-- Field 3 is the part, 6 the version and 7 the update.
names AS (
    SELECT cpe_name, f, len(f) = 13 AS well_formed,
        {cpe_vendor: f[4], cpe_product: f[5], cpe_edition: f[8], cpe_lang: f[9], cpe_sw_edition: f[10],
         cpe_target_sw: f[11], cpe_target_hw: f[12], cpe_other: f[13]} AS key,
        CASE WHEN f[6] IN ('*', '-') THEN NULL
             WHEN f[7] IN ('', '*', '-') THEN f[6]
             WHEN regexp_matches(f[7], '^\p{Nd}') THEN f[6] || '-' || f[7]
             ELSE f[6] || f[7] END AS pinned
    FROM (
        SELECT cpe_name, regexp_extract_all(':' || cpe_name, ':((?:[^:\\]|\\.)*)', 1, 's') AS f
        FROM (
            SELECT cpe23_uri AS cpe_name FROM raw_matches
            UNION SELECT unnest(cpe23_items).cpe_name FROM cpe_dict_items
            UNION SELECT successor FROM successors
        )
    )
),

active_entries AS (
    SELECT *, CASE
        WHEN len(deprecations) > 1 THEN 'many_deprecations'
        WHEN redirected AND coalesce(len(targets), 0) != 1 THEN 'target_count'
        WHEN len(targets[1].child_elements) > 0 THEN 'target_children'
        WHEN cpe_name IS NULL THEN 'missing_name'
        WHEN NOT well_formed THEN 'bad_name' END AS reason
    FROM (
        SELECT entry_id, fetch_id, item.cpe_name AS own_name, item.deprecations,
            coalesce(len(item.deprecations), 0) > 0 AS redirected, item.deprecations[1].deprecated_by AS targets,
            if(redirected, targets[1].cpe_name, own_name) AS cpe_name
        FROM dictionary_entries
        WHERE deprecated IS DISTINCT FROM 'true' AND len(cpe23_items) > 0
    ) LEFT JOIN names USING (cpe_name)
),
applications AS (SELECT * FROM active_entries WHERE reason IS NULL AND f[3] = 'a'),

matches AS (
    SELECT *, child_pos = 0 AND node_operator IS NOT DISTINCT FROM 'OR' AS supported,
        vulnerable AND f[6] != '-' AND (f[3] = 'a' OR f[3] = 'o'
            AND (f[4], f[5]) IN (('linux', 'kernel'), ('linux', 'linux_kernel'), ('xen', 'xen'))) AS wanted,
        struct_insert(key,
            start_version := if(f[6] = '*', coalesce(version_start_including, version_start_excluding), pinned),
            end_version := if(f[6] = '*', coalesce(version_end_including, version_end_excluding), pinned),
            start_version_excluded := f[6] = '*' AND version_start_excluding IS NOT NULL,
            end_version_excluded := f[6] = '*' AND version_end_excluding IS NOT NULL) AS entry
    FROM raw_matches LEFT JOIN names ON cpe23_uri = cpe_name
),
item_faults AS (
    SELECT * FROM (
        SELECT arrival, unnest([
            if(cve_id IS NULL, 'missing_id', NULL), if(nodes IS NULL, 'missing_nodes', NULL),
            if(published IS NULL, 'bad_date', NULL), if(last_modified IS NULL, 'bad_date', NULL)]) AS reason
        FROM items
        UNION ALL SELECT arrival, 'missing_operator' FROM top_nodes WHERE node.node_operator IS NULL
        UNION ALL SELECT arrival, CASE
            WHEN vulnerable IS NULL OR cpe23_uri IS NULL THEN 'missing_key'
            WHEN NOT well_formed THEN 'bad_name'
            WHEN pinned IS NOT NULL AND coalesce(version_start_including, version_start_excluding,
                version_end_including, version_end_excluding) IS NOT NULL THEN 'pinned_with_bounds' END
        FROM matches WHERE supported
    ) WHERE reason IS NOT NULL
),
valid_items AS (SELECT * FROM items ANTI JOIN item_faults USING (arrival)),
usable_matches AS (SELECT * FROM matches SEMI JOIN valid_items USING (arrival) WHERE supported AND wanted),

stored_entries AS (
    SELECT cve_id, published, last_modified, entry_pos,
        {cpe_vendor: s ->> 0, cpe_product: s ->> 1, cpe_edition: s ->> 2, cpe_lang: s ->> 3, cpe_sw_edition: s ->> 4,
         cpe_target_sw: s ->> 5, cpe_target_hw: s ->> 6, cpe_other: s ->> 7,
         start_version: s ->> 8, end_version: s ->> 9,
         start_version_excluded: (s ->> 10)::BOOLEAN, end_version_excluded: (s ->> 11)::BOOLEAN} AS entry
    FROM (
        SELECT *, unnest(slots) AS s, (generate_subscripts(slots, 1) - 1)::INT AS entry_pos
        FROM (SELECT cve_id, published, last_modified, json_extract(matches_json, '$[*]') AS slots FROM stored_cves)
    )
),
stored_products AS (
    SELECT DISTINCT cve_id, published, last_modified, entry.cpe_vendor, entry.cpe_product FROM stored_entries
),

-- The valid items, and the stored rows once for each kind of snapshot, which they precede.
copies AS (
    SELECT * REPLACE (coalesce(entries, []) AS entries), coalesce(len(entries), 0)::INT AS match_count,
        list_sort(list_distinct(list_transform(entries, lambda e: e.cpe_vendor || ':' || e.cpe_product))) AS pairs
    FROM (
        SELECT * FROM valid_items LEFT JOIN (
            SELECT arrival, list(entry) AS entries
            FROM (SELECT DISTINCT arrival, f[3:], entry FROM usable_matches) GROUP BY arrival
        ) USING (arrival)
        UNION ALL BY NAME
        SELECT unnest([true, false]) AS unpacked, [-1] AS arrival, cve_id, published, last_modified, entries
        FROM stored_cves
        LEFT JOIN (SELECT cve_id, list(entry) AS entries FROM stored_entries GROUP BY cve_id) USING (cve_id)
    )
),
states AS (
    SELECT *, max(last_modified) OVER (
        PARTITION BY unpacked, cve_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_last_modified
    FROM copies
    QUALIFY coalesce(last_modified > previous_last_modified, true)
),
accepted AS (SELECT * FROM states WHERE fetch_id IS NOT NULL),
winners AS (
    SELECT * FROM copies
    QUALIFY row_number() OVER (PARTITION BY unpacked, cve_id ORDER BY last_modified DESC, arrival) = 1
),
-- The hex digits of escapes are lowered between the escaped backslashes.
written_winners AS (
    SELECT *, if(match_count = 0, NULL, '[' || array_to_string(list_sort(texts), ',') || ']') AS matches_json
    FROM (
        SELECT *, list_transform(entries, lambda e: array_to_string(list_transform(
            string_split(json_array(
                e.cpe_vendor, e.cpe_product, e.cpe_edition, e.cpe_lang, e.cpe_sw_edition, e.cpe_target_sw,
                e.cpe_target_hw, e.cpe_other, e.start_version, e.end_version, e.start_version_excluded,
                e.end_version_excluded)::VARCHAR, '\\'),
            lambda stretch: array_to_string(list_transform(
                string_split(stretch, '\u'), lambda rest, n: if(n = 1, rest, lower(rest[:4]) || rest[5:])), '\u')
        ), '\\')) AS texts
        FROM winners
    )
),
update_log AS (
    SELECT *, split_part(cpe_pair, ':', 1) AS cpe_vendor, split_part(cpe_pair, ':', 2) AS cpe_product
    FROM (SELECT unpacked, url, item_id, cve_id, unnest(pairs) AS cpe_pair FROM accepted)
),

-- The entries of the CVE table as 'stored', after the 'unpacked' items, and after the feed 'files'.
table_entries AS (
    SELECT 'stored' AS stage, cve_id, published, entry_pos, entry FROM stored_entries
    UNION ALL SELECT if(unpacked, 'unpacked', 'files'), cve_id, published, NULL, unnest(entries) FROM winners
),

-- Every version that occurs, numbered in software order by comparing token lists padded with zeros.
version_tokens AS (
    SELECT version, list_transform(
        regexp_extract_all(
            regexp_replace(regexp_replace(
                regexp_replace(lower(regexp_replace(version, '[^0-9A-Za-z]', ' ', 'g')), '([0-9]+)', '\1 ', 'g'),
                '\ba([0-9])', 'alpha\1', 'g'), '\bb([0-9])', 'beta\1', 'g'),
            '[0-9]+|[a-z]+'),
        lambda token: CASE
            WHEN token IN ('dev', 'snapshot') THEN (0, 0, '')
            WHEN token = 'alpha' THEN (0, 1, '')
            WHEN token = 'beta' THEN (0, 2, '')
            WHEN token = 'milestone' THEN (0, 3, '')
            WHEN token IN ('pre', 'preview') THEN (0, 4, '')
            WHEN token = 'rc' THEN (0, 5, '')
            WHEN ltrim(token, '0') = '' THEN (1, 0, '')
            WHEN token >= 'a' THEN (2, 0, token)
            ELSE (3, len(ltrim(token, '0')), ltrim(token, '0')) END) AS tokens
    FROM (
        SELECT package_version AS version FROM packages
        UNION SELECT unnest([entry.start_version, entry.end_version]) FROM stored_entries
        UNION SELECT unnest([entry.start_version, entry.end_version]) FROM matches
        UNION SELECT pinned FROM names
    ) WHERE version IS NOT NULL
),
versions AS (
    SELECT version, dense_rank() OVER (
        ORDER BY list_resize(tokens, (SELECT max(len(tokens)) FROM version_tokens), (1, 0, ''))) AS place
    FROM version_tokens
),

-- A range contains the versions whose place is between `low` and `high`.
ranges AS (
    SELECT table_entries.*, unnest(entry), first.place AS start_place, last.place AS end_place,
        (entry.cpe_vendor, entry.cpe_product, entry.cpe_edition, entry.cpe_lang, entry.cpe_sw_edition,
         entry.cpe_target_sw, entry.cpe_target_hw, entry.cpe_other) AS key,
        coalesce(first.place + if(entry.start_version_excluded, 0.25, 0), 0) AS low,
        last.place - if(entry.end_version_excluded, 0.25, 0) AS high,
        last.place < max(last.place) FILTER (first.place IS NULL) OVER (PARTITION BY stage, key) AS covered
    FROM table_entries
    LEFT JOIN versions AS first ON first.version = entry.start_version
    LEFT JOIN versions AS last ON last.version = entry.end_version
),
kept_ranges AS (
    SELECT DISTINCT stage, entry, key, cpe_vendor, cpe_product, low, high
    FROM ranges WHERE end_version IS NOT NULL AND covered IS NOT true
),

placed_packages AS (SELECT packages.*, place FROM packages LEFT JOIN versions ON version = package_version),
verdicts AS (
    SELECT p.*, count(r.entry) AS range_count, CASE
        WHEN p.cpe_vendor IS NULL OR p.cpe_product IS NULL THEN 'unmapped'
        WHEN p.package_version IS NULL THEN 'no_version'
        WHEN count(r.entry) > 0 THEN 'vulnerable' ELSE 'clear' END AS verdict
    FROM (SELECT *, unnest(['stored', 'unpacked']) AS stage FROM placed_packages) AS p
    LEFT JOIN kept_ranges AS r
        ON r.stage = p.stage AND r.cpe_vendor = p.cpe_vendor AND r.cpe_product = p.cpe_product
        AND place BETWEEN low AND high
    GROUP BY p.package_id, p.repo, p.package_name, p.package_version, p.cpe_vendor, p.cpe_product, p.listed_at,
        p.place, p.stage
),
affected_packages AS (
    SELECT DISTINCT package_id, repo, cve_id, published
    FROM placed_packages JOIN ranges USING (cpe_vendor, cpe_product)
    WHERE stage = 'stored' AND place BETWEEN low AND high
)
