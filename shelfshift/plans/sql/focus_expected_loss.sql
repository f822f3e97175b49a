-- Focus customers' expected loss per SKU.
-- uses: primary_user_sku_stats, user_classes, sku_loss_weights
WITH utility AS (
    SELECT cover, item_third_cate_cd, user_id, item_sku_id, total_net_sales,
           nullif(level3_net_sales, 0) AS in_category,
           self_switch_prob * sku_net_sales AS denominator,
           denominator / in_category AS p,
           p * total_net_sales + (1 - p) * denominator AS f
    FROM primary_user_sku_stats
    JOIN user_classes USING (cover, item_third_cate_cd, user_id)
    JOIN sku_loss_weights USING (item_sku_id, item_third_cate_cd)
    WHERE user_class = 'focus'
)
SELECT item_third_cate_cd, user_id, item_sku_id, denominator, p, f,
       if(abs(sum(f) OVER buyer) >= 1e-9,
          sum(denominator) OVER buyer / in_category * f / sum(f) OVER buyer * total_net_sales, NULL) AS expected_loss
FROM utility
WINDOW buyer AS (PARTITION BY cover, item_third_cate_cd, user_id)
