SELECT cpe_name, len(f)::INT AS field_count, g[3] AS cpe_part, g[4] AS cpe_vendor, g[5] AS cpe_product,
    g[6] AS cpe_version, g[7] AS cpe_update, g[8] AS cpe_edition, g[9] AS cpe_lang, g[10] AS cpe_sw_edition,
    g[11] AS cpe_target_sw, g[12] AS cpe_target_hw, g[13] AS cpe_other
FROM (SELECT *, if(well_formed, f, NULL) AS g FROM names)
WHERE cpe_name IN (
    SELECT cpe23_uri FROM raw_matches WHERE item_id IS NOT NULL AND child_pos = 0
    UNION SELECT unnest(cpe23_items).cpe_name FROM cpe_dict_items
)
