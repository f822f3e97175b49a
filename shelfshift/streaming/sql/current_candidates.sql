-- The latest listing of each SKU.
SELECT sku_id, web_id, sku_name, item_third_cate_cd, rival_price, dt, count(*) OVER sku AS versions
FROM candidate_skus
WINDOW sku AS (PARTITION BY sku_id)
QUALIFY row_number() OVER (sku ORDER BY dt DESC, row_seq DESC) = 1
