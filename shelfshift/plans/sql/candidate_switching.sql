-- Measured or forecast self-switching per candidate, and its square.
-- uses: candidate_base, self_switching
SELECT item_third_cate_cd, item_sku_id, selfswitching, switchprob_predicted AS predicted_selfswitching,
       coalesce(selfswitching ** 2, switchprob_predicted ** 2, 0) AS final_switching
FROM candidate_base
LEFT JOIN self_switching USING (item_third_cate_cd, item_sku_id) LEFT JOIN sku_estimates USING (item_sku_id)
