SELECT entry_id, fetch_id, cpe_name, redirected FROM active_entries WHERE reason IS NULL
