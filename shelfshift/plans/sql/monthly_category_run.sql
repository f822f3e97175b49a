-- The rows and distinct items of the month's six results, per category.
-- uses: order_switching_sku, order_switching_brand, loyal_halo, all_halo, rated_candidates, candidate_base
SELECT result_name, item_third_cate_cd, DATE '2017-07-31' AS dt,
       count(*) AS row_count, count(DISTINCT item) AS item_count
FROM (
    SELECT 'order_switching_sku' AS result_name, item_third_cate_cd, src_item_id AS item FROM order_switching_sku
    UNION ALL SELECT 'order_switching_brand', item_third_cate_cd, src_item_id FROM order_switching_brand
    UNION ALL SELECT 'loyal_halo', item_third_cate_cd, item_sku_id FROM loyal_halo
    UNION ALL SELECT 'all_halo', item_third_cate_cd, item_sku_id FROM all_halo
    UNION ALL SELECT 'profit_rate_predict', item_third_cate_cd, item_sku_id FROM rated_candidates
    UNION ALL SELECT 'selection_input', item_third_cate_cd, item_sku_id FROM candidate_base
)
GROUP BY ALL
