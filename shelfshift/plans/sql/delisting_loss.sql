-- Sales times switching times halo, for self-operated candidates.
-- uses: candidate_base, candidate_switching, loyal_halo
SELECT *, total_net_sales * final_switching AS direct_loss,
       total_net_sales * final_switching * halo_factor AS total_loss
FROM (
    SELECT c.item_third_cate_cd, item_sku_id, coalesce(total_net_sales, 0) AS total_net_sales, final_switching,
           coalesce(halo_factor, 1) AS halo_factor
    FROM candidate_base c JOIN candidate_switching USING (item_third_cate_cd, item_sku_id)
    LEFT JOIN sku_estimates USING (item_sku_id) LEFT JOIN loyal_halo USING (item_sku_id)
    WHERE web_id = 0
)
