-- Each current SKU's mean list price over its snapshot days.
-- uses: current_skus
SELECT s.item_sku_id, s.item_first_cate_cd, s.item_second_cate_cd, s.item_third_cate_cd,
       avg(h.list_price) AS price
FROM current_skus s JOIN (SELECT DISTINCT * FROM sku_snapshots) h USING (item_sku_id)
WHERE s.item_third_cate_cd IS NOT NULL
GROUP BY ALL
