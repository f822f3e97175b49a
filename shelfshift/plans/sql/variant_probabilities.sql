-- Each pair's share of the adjusted spend that leaves its source.
-- uses: variant_adjusted_spend
SELECT scope.variant, scope.category AS item_third_cate_cd, scope.subclass,
       from_item_id AS src_item_id, item_id AS dst_item_id,
       spendswitch_ad / sum(spendswitch_ad) OVER (PARTITION BY scope, from_item_id) AS switching_prob,
       'order' AS model
FROM variant_adjusted_spend
