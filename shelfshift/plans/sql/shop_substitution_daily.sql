-- Pairs of views within a session and category, counted per shop pair.
-- uses: listed_shop_views
WITH seen AS (
    SELECT * FROM listed_shop_views WHERE dt BETWEEN DATE '2017-05-02' AND DATE '2017-07-31'
), pairs AS (
    SELECT a.pop_vender_id AS from_shop_id, b.pop_vender_id AS to_shop_id, count(*) AS page_views_switch
    FROM seen a JOIN seen b USING (session_id, bs, request_dt, item_third_cate_cd)
    GROUP BY ALL
), shops AS (
    SELECT vender_id, min(shop_name) AS shop_name, min(shop_url) AS shop_url
    FROM shop_snapshots WHERE dt = DATE '2017-08-01' GROUP BY ALL
)
SELECT from_shop_id, f.shop_name AS from_shop_name, f.shop_url AS from_shop_url,
       to_shop_id, t.shop_name AS to_shop_name, t.shop_url AS to_shop_url, page_views_switch,
       (sum(page_views_switch) OVER (PARTITION BY from_shop_id))::BIGINT AS from_shop_total_switch,
       page_views_switch / from_shop_total_switch AS switch_prob
FROM pairs JOIN shops f ON f.vender_id = from_shop_id JOIN shops t ON t.vender_id = to_shop_id
