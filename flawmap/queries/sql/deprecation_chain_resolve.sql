WITH RECURSIVE links AS (
    SELECT cpe_name, min(successor) AS successor
    FROM successors
    WHERE fetch_id = (SELECT max(fetch_id) FROM cpe_dict_items) AND cpe_name IS NOT NULL AND successor IS NOT NULL
    GROUP BY cpe_name
),
walks AS (
    SELECT cpe_name, successor AS reached, [cpe_name] AS visited FROM links
    UNION ALL
    SELECT walks.cpe_name, successor, list_append(visited, reached)
    FROM walks JOIN links ON links.cpe_name = reached
    WHERE NOT list_contains(visited, reached)
),
listed AS (SELECT item.cpe_name FROM dictionary_entries WHERE fetch_id = (SELECT max(fetch_id) FROM cpe_dict_items))
SELECT cpe_name,
    CASE WHEN reached IS NULL THEN 'loop' WHEN reached IN (FROM listed) THEN 'resolved' ELSE 'dangling' END AS outcome,
    reached AS final_name, len(visited)::INT AS hop_count
FROM links LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT cpe_name FROM links)) USING (cpe_name)
