SELECT unnest(entry) FROM (SELECT DISTINCT entry FROM stored_entries)
