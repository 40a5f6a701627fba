SELECT item_id, fetch_id, cve_id, last_modified, previous_last_modified FROM accepted WHERE unpacked
