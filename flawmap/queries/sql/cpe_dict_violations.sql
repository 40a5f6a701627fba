SELECT entry_id, fetch_id, own_name AS cpe_name, reason FROM active_entries WHERE reason IS NOT NULL
