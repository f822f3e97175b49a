-- Regular customers' daily baskets of head SKUs.
-- uses: variant_baskets
SELECT scope.category AS item_third_cate_cd, * EXCLUDE (scope, parent_sale_ord_id)
FROM variant_baskets WHERE scope.variant = 'sku'
