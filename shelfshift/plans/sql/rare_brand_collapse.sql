-- Priced SKUs' brands, with rare ones folded into "other".
-- uses: imputed_attributes, sku_mean_price
SELECT item_third_cate_cd, sku_id, attr_value AS brand,
       count(*) OVER (PARTITION BY item_third_cate_cd, attr_value) AS brand_skus,
       if(brand_skus < 3, '其它', attr_value) AS model_brand
FROM imputed_attributes JOIN sku_mean_price USING (item_third_cate_cd, sku_id)
WHERE attr_name = '品牌'
