-- Sales, and margins at the booked rate or the site's mean.
-- uses: candidate_base, sku_observed_profit
SELECT *, profit_rate / 100 * average_net_sales AS average_net_margin,
       profit_rate / 100 * total_net_sales AS total_net_margin
FROM (
    SELECT item_third_cate_cd, item_sku_id, web_id,
           coalesce(average_net_sales, 0) AS average_net_sales, coalesce(total_net_sales, 0) AS total_net_sales,
           coalesce(first_day_of_sale, DATE '2016-08-01') AS first_day_of_sale,
           coalesce(predicted_sales, 0) AS predicted_average_net_sales,
           o.profit_rate IS NOT NULL AS is_observed,
           coalesce(o.profit_rate, if(web_id IN (0, 1, 2), avg(o.profit_rate) OVER site, NULL)) AS profit_rate
    FROM candidate_base
    LEFT JOIN sku_observed_profit o USING (item_third_cate_cd, item_sku_id)
    LEFT JOIN sku_estimates USING (item_sku_id)
    WINDOW site AS (PARTITION BY item_third_cate_cd, web_id)
)
