-- The SKUs within the first 80% of each category's quantity.
-- uses: variant_head_skus
SELECT scope.category AS item_third_cate_cd, item_sku_id, sale_qtty, sales_place, so_far / total AS cum_ratio
FROM variant_head_skus WHERE scope.variant = 'sku'
