-- The loyal-customer halo beside the delivered factors.
-- uses: loyal_halo
SELECT item_sku_id, halo_factor AS loyal_halo,
       coalesce(old_user_halo_outside, 0) AS old_user_halo_outside,
       coalesce(old_user_new_halo_within, 0) AS old_user_new_halo_within,
       coalesce(new_user_halo_outside, 0) AS new_user_halo_outside,
       coalesce(new_user_halo_within, 0) AS new_user_halo_within,
       item_first_cate_cd, item_second_cate_cd, item_third_cate_cd
FROM loyal_halo LEFT JOIN sku_estimates USING (item_sku_id)
