SELECT *, concat_ws(':', 'cpe:2.3:a', cpe_vendor, cpe_product, '*', '*', cpe_edition, cpe_lang, cpe_sw_edition,
    cpe_target_sw, cpe_target_hw, cpe_other) AS cpe_name
FROM stored_dictionary
