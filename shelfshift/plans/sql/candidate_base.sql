-- The last listing of each SKU, if it is the rival's or on sale.
-- uses: current_skus
SELECT c.item_third_cate_cd, sku_id AS item_sku_id, web_id, c.sku_name
FROM (
    SELECT * FROM candidate_skus WHERE dt = DATE '2017-07-31'
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY item_third_cate_cd, sku_id)
) c LEFT JOIN current_skus s ON s.item_sku_id = sku_id AND s.item_third_cate_cd = c.item_third_cate_cd
WHERE web_id = 2 OR sku_status_cd = 3001
