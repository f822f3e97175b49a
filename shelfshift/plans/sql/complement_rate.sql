-- The complement rate of SKUs that share a basket.
-- uses: variant_complement_rate
SELECT scope.category AS item_third_cate_cd, * EXCLUDE (scope)
FROM variant_complement_rate WHERE scope.variant = 'sku'
