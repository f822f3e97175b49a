-- The share of a shop's best sellers that are matched with another shop.
-- uses: mirrored_matches, shop_top_spus
SELECT pop_vender_id1, pop_vender_id2, count(DISTINCT main_sku_id1) AS match_spu_num, spu_num,
       count(DISTINCT main_sku_id1) / spu_num AS overlap_ratio
FROM mirrored_matches
JOIN (SELECT *, count(*) OVER (PARTITION BY vender_id) AS spu_num FROM shop_top_spus)
  ON vender_id = pop_vender_id1 AND main_sku_id = main_sku_id1
WHERE pop_vender_id1 <> pop_vender_id2
GROUP BY pop_vender_id1, pop_vender_id2, spu_num
