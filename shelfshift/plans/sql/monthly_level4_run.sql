-- The rows, distinct items and summed key figure of a level-4 month's results.
-- uses: order_switching_level4, order_switching_brand_level4, loyal_halo_level4, rated_candidates
-- uses: candidate_switching, level4_members
SELECT result_name, item_third_cate_cd, subclass, DATE '2017-07-31' AS dt,
       count(*) AS row_count, count(DISTINCT item) AS item_count, sum(figure) AS value_sum
FROM (
    SELECT 'sku_switching' AS result_name, item_third_cate_cd, subclass, src_item_id AS item,
           if(src_item_id = dst_item_id, switching_prob, 0) AS figure
    FROM order_switching_level4
    UNION ALL
    SELECT 'brand_switching', item_third_cate_cd, subclass, src_item_id, if(src_item_id = dst_item_id, switching_prob, 0)
    FROM order_switching_brand_level4
    UNION ALL
    SELECT unnest(['loyal_halo', 'all_halo']), item_third_cate_cd, NULL, item_sku_id, halo_factor FROM loyal_halo_level4
    UNION ALL
    SELECT 'profit_rate', item_third_cate_cd, NULL, item_sku_id, NULL FROM rated_candidates
    UNION ALL
    SELECT 'selection_input', item_third_cate_cd, subclass, item_sku_id,
           coalesce(switching_prob, predicted_selfswitching, 0) ** 2
    FROM candidate_switching JOIN level4_members USING (item_third_cate_cd, item_sku_id)
    LEFT JOIN (SELECT *, src_item_id AS item_sku_id FROM order_switching_level4 WHERE src_item_id = dst_item_id)
        USING (item_third_cate_cd, subclass, item_sku_id)
)
GROUP BY ALL
