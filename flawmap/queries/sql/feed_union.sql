SELECT item_id, cve_id, cycle_no, feed_rank, row_number() OVER (ORDER BY cycle_no, feed_rank, item_id) AS arrival_no
FROM items JOIN feed_labels ON file_name = split_part(url, '/', -1)
WHERE unpacked AND tier != 'dict'
