SELECT item_id, cve_id, unnest(pairs) AS cpe_pair FROM copies WHERE item_id IS NOT NULL
