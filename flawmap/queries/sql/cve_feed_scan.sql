SELECT file_id, item_pos, cve_id, published_date, last_modified_date, len(nodes)::INT AS node_count,
    coalesce(list_sum(list_transform(nodes, lambda node: len(node.cpe_match))), 0)::INT AS entry_count
FROM file_items
