-- The corrected spend that moves between SKUs.
-- uses: variant_adjusted_spend
SELECT scope.category AS item_third_cate_cd, * EXCLUDE (scope)
FROM variant_adjusted_spend WHERE scope.variant = 'sku'
