-- Each viewed SKU with the smallest SKU that a chain of mutually strong pairs reaches.
-- uses: log_switching_sku
WITH RECURSIVE strong AS (
    SELECT src_item_id, dst_item_id FROM log_switching_sku
    QUALIFY 20 * page_views_switch >= sum(page_views_switch) OVER (PARTITION BY src_item_id)
), links AS (
    SELECT * FROM strong INTERSECT SELECT dst_item_id, src_item_id FROM strong
), reached(item_third_cate_cd, item_sku_id, other) AS (
    SELECT item_third_cate_cd, src_item_id, src_item_id FROM log_switching_sku
    UNION
    SELECT item_third_cate_cd, dst_item_id, other
    FROM reached JOIN links ON src_item_id = item_sku_id WHERE other < dst_item_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_skus
FROM (SELECT item_third_cate_cd, item_sku_id, min(other) AS cluster_id FROM reached GROUP BY ALL)
