SELECT item_id, reason, cve_id, count(*)::INT AS fault_count
FROM items JOIN item_faults USING (arrival)
WHERE unpacked
GROUP BY ALL
