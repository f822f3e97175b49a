-- The first dictionary entry for each SKU's first brand name.
WITH named AS (
    SELECT * FROM sku_attributes
    WHERE dt = DATE '2017-07-31' AND web_id < 2 AND attr_name = '品牌'
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY item_third_cate_cd, sku_id)
), entries AS (
    SELECT * FROM brand_names WHERE dt = DATE '2017-07-31'
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY brand_name)
)
SELECT named.item_third_cate_cd, sku_id AS item_sku_id, brand_id AS item_id, attr_value AS item_name
FROM named JOIN entries ON attr_value = brand_name
WHERE brand_id IS NOT NULL
