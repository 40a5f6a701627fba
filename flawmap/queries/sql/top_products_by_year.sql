WITH counts AS (
    SELECT year(published AT TIME ZONE 'UTC')::INT AS published_year, cpe_vendor, cpe_product, count(*) AS cve_count
    FROM stored_products
    GROUP BY ALL
)
SELECT published_year,
    (row_number() OVER (PARTITION BY published_year ORDER BY cve_count DESC, cpe_vendor, cpe_product))::INT AS rank_no,
    cpe_vendor, cpe_product, cve_count, coalesce(earlier, 0) AS previous_count
FROM counts LEFT JOIN (
    SELECT published_year + 1 AS published_year, cpe_vendor, cpe_product, cve_count AS earlier FROM counts
) USING (published_year, cpe_vendor, cpe_product)
QUALIFY rank_no <= 10
