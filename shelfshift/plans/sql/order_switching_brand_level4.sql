-- Order switching between the self-operated brands of a subclass.
-- uses: variant_probabilities, scope_catalog
SELECT concat_ws('_', item_first_cate_cd, item_second_cate_cd, item_third_cate_cd, 'self_lvl4', subclass, 'brand')
           AS scope_id,
       p.* EXCLUDE (variant)
FROM variant_probabilities p JOIN scope_catalog USING (item_third_cate_cd)
WHERE variant = 'brand_level4' AND item_type = 'brand'
