-- Shop substitution over all loads.
-- uses: listed_shop_views
SELECT *, page_views_switch / sum(page_views_switch) OVER (PARTITION BY from_shop_id) AS switch_prob
FROM (
    SELECT a.pop_vender_id AS from_shop_id, b.pop_vender_id AS to_shop_id, count(*) AS page_views_switch
    FROM listed_shop_views a JOIN listed_shop_views b USING (session_id, bs, request_dt, item_third_cate_cd)
    GROUP BY ALL
)
