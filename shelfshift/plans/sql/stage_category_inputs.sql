-- The number of rows of each extract per category.
-- uses: extract_orders, ledger_rows, current_skus
SELECT extract_name, item_third_cate_cd, count(*) AS row_count
FROM (
    SELECT 'orders' AS extract_name, item_third_cate_cd FROM extract_orders
    UNION ALL SELECT 'skus', item_third_cate_cd FROM sku_snapshots WHERE dt = DATE '2017-07-31'
    UNION ALL SELECT 'attributes', item_third_cate_cd FROM sku_attributes WHERE dt = DATE '2017-07-31'
    UNION ALL SELECT 'candidates', item_third_cate_cd FROM candidate_skus WHERE dt <= DATE '2017-07-31'
    UNION ALL SELECT 'gmv', cid3 FROM shop_gmv WHERE dt <= DATE '2017-07-31'
    UNION ALL SELECT 'profit', item_third_cate_cd FROM ledger_rows
    UNION ALL SELECT 'matches', item_third_cate_cd
              FROM shop_sku_matches m JOIN current_skus ON sku_id1 = item_sku_id
              WHERE m.dt = (SELECT max(dt) FROM shop_sku_matches)
    UNION ALL SELECT 'brand_map', item_third_cate_cd FROM brand_names WHERE dt = DATE '2017-07-31' AND status = 1
    UNION ALL SELECT 'brands', 'all' FROM brand_names WHERE dt = DATE '2017-07-31'
)
WHERE item_third_cate_cd IS NOT NULL
GROUP BY ALL
