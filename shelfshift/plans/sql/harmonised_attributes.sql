-- Distinct attribute rows with the rival's brands under their standard names.
SELECT DISTINCT a.item_third_cate_cd, sku_id, web_id, attr_name, coalesce(brand_name, attr_value) AS attr_value
FROM sku_attributes a LEFT JOIN (
    SELECT *, 2 AS site, '品牌' AS attribute FROM brand_names WHERE status = 1 AND brand_name IS NOT NULL
) b ON web_id = site AND attr_name = attribute AND b.dt = a.dt
   AND b.item_third_cate_cd = a.item_third_cate_cd AND rival_brand_name = attr_value
WHERE a.dt = DATE '2017-07-31' AND web_id IS NOT NULL AND attr_name IS NOT NULL
