SELECT DISTINCT cve_id, last_modified FROM valid_items WHERE unpacked
