-- Alpha and the halo factor beside each SKU's class sales.
-- uses: sku_class_sales, focus_expected_loss
WITH alphas AS (
    SELECT item_sku_id, sum(expected_loss) / sum(denominator) AS ratio
    FROM focus_expected_loss GROUP BY ALL HAVING abs(sum(denominator)) >= 1e-9
)
SELECT cover AS halo_cover_cd,
       if(cover = '1316_1319_1320_12259_911', 'FMCG', 'Level-1 category ' || cover) AS halo_cover_name,
       item_sku_id,
       if(ratio > 1 AND focus_user_total_sales > 0 AND sku_total_sales > 0,
          (ratio * focus_user_total_sales + primary_user_total_sales + other_user_total_sales) / sku_total_sales,
          1) AS halo_factor,
       coalesce(ratio, 1) AS alpha,
       s.* EXCLUDE (item_sku_id, cover, item_first_cate_cd, item_second_cate_cd, item_third_cate_cd),
       item_first_cate_cd, item_second_cate_cd, item_third_cate_cd
FROM sku_class_sales s LEFT JOIN alphas USING (item_sku_id)
