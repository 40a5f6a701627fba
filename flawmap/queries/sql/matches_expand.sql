SELECT cve_id, entry_pos, unnest(entry) FROM stored_entries
