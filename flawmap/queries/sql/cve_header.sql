SELECT item_id, cve_id, published, last_modified FROM items WHERE unpacked
