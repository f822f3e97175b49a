-- The lines of head SKUs, with the item that each stands for.
-- uses: variant_lines, variant_head_skus, sku_brand_map
SELECT l.*, if(variant LIKE 'brand%', b.item_id, item_sku_id) AS item_id
FROM variant_lines l
SEMI JOIN variant_head_skus USING (scope, item_sku_id)
LEFT JOIN sku_brand_map b USING (item_third_cate_cd, item_sku_id)
WHERE variant NOT LIKE 'brand%' OR b.item_id IS NOT NULL
