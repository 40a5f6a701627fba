SELECT item_id, cpe_pair, cve_id, cpe_vendor, cpe_product FROM update_log WHERE unpacked
