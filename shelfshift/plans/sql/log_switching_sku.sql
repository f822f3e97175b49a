-- Pairs of views within a session, counted per SKU pair.
-- uses: sku_views, scope_catalog
WITH pairs AS (
    SELECT item_third_cate_cd, a.item_sku_id AS src_item_id, b.item_sku_id AS dst_item_id,
           count(*) AS page_views_switch
    FROM sku_views a JOIN sku_views b USING (item_third_cate_cd, user_log_acct, session_id, bs, request_dt)
    GROUP BY ALL
)
SELECT scope_id, pairs.*,
       page_views_switch / sum(page_views_switch) OVER (PARTITION BY src_item_id) AS switching_prob,
       'log' AS model
FROM pairs JOIN scope_catalog USING (item_third_cate_cd)
WHERE item_type = 'sku'
