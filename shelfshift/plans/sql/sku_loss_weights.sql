-- Squared self-switching, or the category's sales-weighted average of it.
-- uses: sku_class_sales, self_switching
WITH weighted AS (
    SELECT item_sku_id, item_third_cate_cd, selfswitching * selfswitching AS own_weight,
           round(100 * list_sum([focus_user_total_sales, primary_user_total_sales, other_user_total_sales])) AS sold
    FROM sku_class_sales LEFT JOIN self_switching USING (item_third_cate_cd, item_sku_id)
)
SELECT item_sku_id, item_third_cate_cd, own_weight,
       sum(own_weight * sold) OVER category
           / nullif(sum(sold) FILTER (own_weight IS NOT NULL) OVER category, 0) AS avg_self_switch,
       coalesce(own_weight, avg_self_switch) AS self_switch_prob
FROM weighted
WINDOW category AS (PARTITION BY item_third_cate_cd)
