SELECT fetch_id, unnest(key), count(*) AS entry_count FROM applications GROUP BY fetch_id, key
