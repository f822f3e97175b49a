-- Order switching between SKUs.
-- uses: variant_probabilities, scope_catalog
SELECT scope_id, p.* EXCLUDE (variant, subclass)
FROM variant_probabilities p JOIN scope_catalog USING (item_third_cate_cd)
WHERE variant = 'sku' AND item_type = 'sku'
