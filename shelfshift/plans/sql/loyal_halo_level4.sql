-- The halo with self-switching measured within subclasses.
-- uses: sku_class_sales, order_switching_level4, primary_user_sku_stats, user_classes
WITH own AS (
    SELECT s.item_sku_id, s.item_third_cate_cd, switching_prob * switching_prob AS weight,
           round(100 * list_sum([focus_user_total_sales, primary_user_total_sales, other_user_total_sales])) AS sold
    FROM sku_class_sales s LEFT JOIN order_switching_level4 o
      ON o.item_third_cate_cd = s.item_third_cate_cd AND src_item_id = item_sku_id AND dst_item_id = item_sku_id
), weights AS (
    SELECT item_sku_id,
           coalesce(weight, sum(weight * sold) OVER category
                            / nullif(sum(sold) FILTER (weight IS NOT NULL) OVER category, 0)) AS weight
    FROM own WINDOW category AS (PARTITION BY item_third_cate_cd)
), utility AS (
    SELECT cover, item_third_cate_cd, user_id, item_sku_id, total_net_sales,
           nullif(level3_net_sales, 0) AS in_category, weight * sku_net_sales AS direct,
           direct / in_category * total_net_sales + (1 - direct / in_category) * direct AS f
    FROM primary_user_sku_stats
    JOIN user_classes USING (cover, item_third_cate_cd, user_id) JOIN weights USING (item_sku_id)
    WHERE user_class = 'focus'
), losses AS (
    SELECT item_sku_id, direct,
           if(abs(sum(f) OVER buyer) >= 1e-9,
              sum(direct) OVER buyer / in_category * f / sum(f) OVER buyer * total_net_sales, NULL) AS loss
    FROM utility WINDOW buyer AS (PARTITION BY cover, item_third_cate_cd, user_id)
), alphas AS (
    SELECT item_sku_id, sum(loss) / sum(direct) AS ratio FROM losses GROUP BY ALL HAVING abs(sum(direct)) >= 1e-9
)
SELECT item_sku_id, item_third_cate_cd, coalesce(ratio, 1) AS alpha,
       if(ratio > 1 AND focus_user_total_sales > 0 AND sku_total_sales > 0,
          (ratio * focus_user_total_sales + primary_user_total_sales + other_user_total_sales) / sku_total_sales,
          1) AS halo_factor
FROM sku_class_sales LEFT JOIN alphas USING (item_sku_id)
