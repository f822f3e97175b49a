-- Order switching between brands.
-- uses: variant_probabilities, scope_catalog
SELECT scope_id, p.* EXCLUDE (variant, subclass)
FROM variant_probabilities p JOIN scope_catalog USING (item_third_cate_cd)
WHERE variant = 'brand' AND item_type = 'brand'
