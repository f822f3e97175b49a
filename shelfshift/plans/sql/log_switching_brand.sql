-- Pairs of views within a session, counted per brand pair.
-- uses: sku_views, scope_catalog
WITH brands AS (
    SELECT DISTINCT a.item_third_cate_cd, sku_id AS item_sku_id, brand_id
    FROM sku_attributes a JOIN brand_names b ON attr_value = brand_name AND a.dt = b.dt
    WHERE a.dt = DATE '2017-07-31' AND web_id < 2 AND attr_name = '品牌' AND brand_id IS NOT NULL
), seen AS (
    SELECT * FROM sku_views JOIN brands USING (item_third_cate_cd, item_sku_id)
), pairs AS (
    SELECT item_third_cate_cd, a.brand_id AS src_item_id, b.brand_id AS dst_item_id, count(*) AS page_views_switch
    FROM seen a JOIN seen b USING (item_third_cate_cd, user_log_acct, session_id, bs, request_dt)
    GROUP BY ALL
)
SELECT scope_id, pairs.*,
       page_views_switch / sum(page_views_switch) OVER (PARTITION BY item_third_cate_cd, src_item_id)
           AS switching_prob,
       'log' AS model
FROM pairs JOIN scope_catalog USING (item_third_cate_cd)
WHERE item_type = 'brand'
