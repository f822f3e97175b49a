-- Each SKU's buyers and sales per customer class.
-- uses: halo_order_cents, user_classes
WITH classed AS (
    SELECT item_sku_id, user_class, count(DISTINCT user_id) AS buyers, sum(cents) AS sold
    FROM halo_order_cents JOIN user_classes USING (cover, item_third_cate_cd, user_id)
    GROUP BY ALL
), skus AS (
    SELECT DISTINCT item_sku_id, cover, item_first_cate_cd, item_second_cate_cd, item_third_cate_cd
    FROM halo_order_cents WHERE item_third_cate_cd IS NOT NULL
)
SELECT skus.*,
       f.buyers AS focus_user_num, f.sold / 100 AS focus_user_total_sales,
       f.sold / 100 / f.buyers AS avg_focus_user_sales,
       p.buyers AS primary_user_num, p.sold / 100 AS primary_user_total_sales,
       p.sold / 100 / p.buyers AS avg_primary_user_sales,
       o.buyers AS other_user_num, o.sold / 100 AS other_user_total_sales,
       o.sold / 100 / o.buyers AS avg_other_user_sales,
       (f.sold + p.sold + o.sold) / 100 AS sku_total_sales
FROM skus
LEFT JOIN classed f ON f.item_sku_id = skus.item_sku_id AND f.user_class = 'focus'
LEFT JOIN classed p ON p.item_sku_id = skus.item_sku_id AND p.user_class = 'primary'
LEFT JOIN classed o ON o.item_sku_id = skus.item_sku_id AND o.user_class = 'other'
