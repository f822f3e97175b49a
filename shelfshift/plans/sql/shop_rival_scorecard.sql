-- The three shop measures, joined per ordered pair.
-- uses: shop_substitution_daily, shop_spu_overlap_daily, shop_volume_similarity_daily
SELECT vender_id, rival_vender_id, switch_prob, overlap_ratio, rank_gap,
       coalesce(in_views, 0) + coalesce(in_products, 0) + coalesce(in_volume, 0) AS signals
FROM (
    SELECT from_shop_id AS vender_id, to_shop_id AS rival_vender_id, switch_prob, 1 AS in_views
    FROM shop_substitution_daily
) FULL JOIN (
    SELECT pop_vender_id1 AS vender_id, pop_vender_id2 AS rival_vender_id, overlap_ratio, 1 AS in_products
    FROM shop_spu_overlap_daily
) USING (vender_id, rival_vender_id) FULL JOIN (
    SELECT vender_id, similar_vender_id AS rival_vender_id,
           min(abs(gmv_rank - similar_vender_gmv_rank)) AS rank_gap, 1 AS in_volume
    FROM shop_volume_similarity_daily GROUP BY ALL
) USING (vender_id, rival_vender_id)
WHERE vender_id <> rival_vender_id
