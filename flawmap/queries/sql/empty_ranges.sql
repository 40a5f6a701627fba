SELECT cve_id, entry_pos, cpe_vendor, cpe_product, start_version, end_version,
    if(start_place > end_place, 'inverted', 'excluded_point') AS reason
FROM ranges
WHERE stage = 'stored' AND low > high
