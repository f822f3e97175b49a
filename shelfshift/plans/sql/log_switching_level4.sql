-- Pairs of views of marketplace SKUs within a session and subclass.
-- uses: sku_views, level4_members, scope_catalog
WITH seen AS (
    SELECT * FROM sku_views JOIN level4_members USING (item_third_cate_cd, item_sku_id) WHERE type_code < 10
), pairs AS (
    SELECT item_third_cate_cd, subclass, a.item_sku_id AS src_item_id, b.item_sku_id AS dst_item_id,
           count(*) AS page_views_switch
    FROM seen a JOIN seen b USING (item_third_cate_cd, subclass, user_log_acct, session_id, bs, request_dt)
    GROUP BY ALL
)
SELECT concat_ws('_', item_first_cate_cd, item_second_cate_cd, item_third_cate_cd, 'pop_lvl4', subclass, 'sku')
           AS scope_id,
       pairs.*,
       page_views_switch / sum(page_views_switch) OVER (PARTITION BY src_item_id) AS switching_prob,
       'log' AS model
FROM pairs JOIN scope_catalog USING (item_third_cate_cd)
WHERE item_type = 'sku'
