-- The lift of SKUs that share a basket.
-- uses: variant_lift
SELECT scope.category AS item_third_cate_cd, * EXCLUDE (scope)
FROM variant_lift WHERE scope.variant = 'sku'
