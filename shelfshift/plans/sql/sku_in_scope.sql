-- The head SKUs of each SKU scope, with their names.
-- uses: head_skus, current_skus, scope_catalog
SELECT scope_id, item_sku_id, item_sku_id AS item_id, sku_name AS item_name, item_type
FROM head_skus
JOIN current_skus USING (item_third_cate_cd, item_sku_id) JOIN scope_catalog USING (item_third_cate_cd)
WHERE item_type = 'sku'
