-- Each brand's SKUs and mean price per site.
-- uses: attribute_matrix, sku_mean_price
SELECT item_third_cate_cd, attr_value AS brand,
       count(*) FILTER (web_id = 0) AS self_skus, count(*) FILTER (web_id = 1) AS pop_skus,
       count(*) FILTER (web_id = 2) AS rival_skus,
       avg(mean_price) FILTER (web_id IN (0, 1)) AS own_price, avg(mean_price) FILTER (web_id = 2) AS rival_price,
       rival_skus > 0 AND self_skus = 0 AND pop_skus = 0 AS rival_only
FROM attribute_matrix LEFT JOIN sku_mean_price USING (item_third_cate_cd, sku_id)
WHERE attr_name = '品牌' AND attr_value IS NOT NULL
GROUP BY item_third_cate_cd, attr_value
