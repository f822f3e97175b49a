-- The concentration of each customer's spend on SKUs.
-- uses: variant_theil_index
SELECT scope.category AS item_third_cate_cd, * EXCLUDE (scope)
FROM variant_theil_index WHERE scope.variant = 'sku'
