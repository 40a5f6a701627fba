SELECT DISTINCT unnest(['default', if(tier = 'fast', 'fast', 'slow+dict')]) AS selection, url, tier,
    if(tier = 'dict', 'cpe_dict', 'cve_feed') AS source_type, period_s, feed_rank
FROM fetch_log JOIN feed_labels ON file_name = split_part(url, '/', -1)
