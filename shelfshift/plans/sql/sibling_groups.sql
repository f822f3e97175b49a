-- The categories sold under each cover and level-2 code, and the code of their group.
-- uses: halo_orders
SELECT cover, item_second_cate_cd, list(DISTINCT item_third_cate_cd ORDER BY item_third_cate_cd) AS members,
       string_agg(DISTINCT item_third_cate_cd, '-' ORDER BY item_third_cate_cd) AS merged_cate_cd
FROM halo_orders WHERE item_second_cate_cd IS NOT NULL AND item_third_cate_cd IS NOT NULL
GROUP BY cover, item_second_cate_cd
