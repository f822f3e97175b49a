-- Regular customers' single orders of head SKUs at full price.
-- uses: variant_baskets
SELECT scope.category AS item_third_cate_cd, * EXCLUDE (scope, sale_day)
FROM variant_baskets WHERE scope.variant = 'full_price'
