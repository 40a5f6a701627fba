SELECT entry_id, fetch_id, own_name AS cpe_name FROM active_entries
