WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS size
    FROM (SELECT DISTINCT cve_id, unnest(cpe_pairs) AS product FROM stored_cves)
    QUALIFY size >= 3
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM named AS a JOIN named AS b ON a.cve_id = b.cve_id AND a.product < b.product
GROUP BY a.product, b.product, a.size, b.size
HAVING similarity >= 0.5
