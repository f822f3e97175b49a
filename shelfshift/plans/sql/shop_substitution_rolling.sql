-- Shop substitution over the 91 days before 2017-08-04, worked out from scratch.
-- uses: listed_shop_views
WITH seen AS (
    SELECT * FROM listed_shop_views WHERE dt BETWEEN DATE '2017-05-05' AND DATE '2017-08-03'
)
SELECT *, (sum(page_views_switch) OVER (PARTITION BY from_shop_id))::BIGINT AS from_shop_total_switch,
       page_views_switch / from_shop_total_switch AS switch_prob
FROM (
    SELECT a.pop_vender_id AS from_shop_id, b.pop_vender_id AS to_shop_id, count(*) AS page_views_switch
    FROM seen a JOIN seen b USING (session_id, bs, request_dt, item_third_cate_cd)
    GROUP BY ALL
)
