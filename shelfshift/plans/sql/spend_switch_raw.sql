-- The spend that moves between SKUs.
-- uses: variant_switched_spend
SELECT scope.category AS item_third_cate_cd, * EXCLUDE (scope)
FROM variant_switched_spend WHERE scope.variant = 'sku'
