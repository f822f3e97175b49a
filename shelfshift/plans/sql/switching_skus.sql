-- The SKUs that get switching probabilities.
-- uses: variant_items
SELECT scope.category AS item_third_cate_cd, * EXCLUDE (scope)
FROM variant_items WHERE scope.variant = 'sku'
