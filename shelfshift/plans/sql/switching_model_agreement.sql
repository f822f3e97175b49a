-- The overlap of order and log probabilities per source.
-- uses: order_switching_sku, log_switching_sku
WITH by_order AS (
    SELECT item_third_cate_cd, src_item_id, count(*) AS order_targets,
           sum(if(src_item_id = dst_item_id, switching_prob, 0)) AS order_self_prob
    FROM order_switching_sku GROUP BY ALL
), by_log AS (
    SELECT item_third_cate_cd, src_item_id, count(*) AS log_targets,
           sum(if(src_item_id = dst_item_id, switching_prob, 0)) AS log_self_prob
    FROM log_switching_sku GROUP BY ALL
), in_both AS (
    SELECT item_third_cate_cd, src_item_id, count(*) AS n, sum(least(o.switching_prob, l.switching_prob)) AS mass
    FROM order_switching_sku o JOIN log_switching_sku l USING (item_third_cate_cd, src_item_id, dst_item_id)
    GROUP BY ALL
)
SELECT item_third_cate_cd, src_item_id, order_targets, log_targets,
       coalesce(n, 0) AS shared_targets, coalesce(mass, 0) AS agreement, order_self_prob, log_self_prob
FROM by_order JOIN by_log USING (item_third_cate_cd, src_item_id)
LEFT JOIN in_both USING (item_third_cate_cd, src_item_id)
