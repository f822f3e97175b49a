-- Each candidate's estimated sales, or else those of its orders.
-- uses: candidate_base, extract_orders
SELECT item_third_cate_cd, item_sku_id, web_id, order_net_sales, first_order_day,
       coalesce(e.total_net_sales, order_net_sales) AS total_net_sales,
       CASE WHEN e.total_net_sales IS NOT NULL THEN 'estimate' WHEN lines > 0 THEN 'orders' ELSE 'unknown' END
           AS sales_source
FROM candidate_base
LEFT JOIN (
    SELECT item_third_cate_cd, item_sku_id, count(*) AS lines, min(sale_ord_tm)::DATE AS first_order_day,
           round(sum(coalesce(after_prefr_amount, 0)), 2) AS order_net_sales
    FROM extract_orders GROUP BY ALL
) USING (item_third_cate_cd, item_sku_id)
LEFT JOIN sku_estimates e USING (item_sku_id)
