SELECT entry_id, fetch_id, unnest(key) FROM applications
