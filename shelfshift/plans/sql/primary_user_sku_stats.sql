-- Primary customers' spend, checkouts and orders per SKU.
-- uses: halo_order_cents, user_spend_ranking
SELECT cover, item_third_cate_cd, user_id, item_sku_id, sum(cents) / 100 AS sku_net_sales,
       count(DISTINCT parent_sale_ord_id) AS sku_basket_num, count(DISTINCT sale_ord_id) AS sku_order_num
FROM halo_order_cents JOIN user_spend_ranking USING (cover, user_id)
WHERE is_primary AND item_third_cate_cd IS NOT NULL
GROUP BY ALL
