SELECT cpe_vendor, cpe_product FROM update_log WHERE NOT unpacked
