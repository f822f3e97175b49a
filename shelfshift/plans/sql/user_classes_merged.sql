-- Customer classes per group of sibling categories.
-- uses: classes_by_level, halo_orders
SELECT cover, code AS item_second_cate_cd, merged_cate_cd, user_id, level3_net_sales, category_share, user_class
FROM classes_by_level JOIN (
    SELECT cover, item_second_cate_cd AS code,
           string_agg(DISTINCT item_third_cate_cd, '-' ORDER BY item_third_cate_cd) AS merged_cate_cd
    FROM halo_orders GROUP BY ALL
) USING (cover, code)
WHERE depth = 2
