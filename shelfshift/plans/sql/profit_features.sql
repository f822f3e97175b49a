-- Value codes and price scores of the priced SKUs.
-- uses: imputed_attributes, sku_mean_price
WITH priced AS (
    SELECT item_third_cate_cd, sku_id,
           (mean_price - avg(mean_price) OVER category) / nullif(stddev_samp(mean_price) OVER category, 0) AS price_z
    FROM sku_mean_price SEMI JOIN imputed_attributes USING (item_third_cate_cd, sku_id)
    WINDOW category AS (PARTITION BY item_third_cate_cd)
)
SELECT item_third_cate_cd, sku_id, web_id, attr_name,
       dense_rank() OVER (PARTITION BY item_third_cate_cd, attr_name ORDER BY attr_value) - 1 AS attr_code, price_z
FROM imputed_attributes JOIN priced USING (item_third_cate_cd, sku_id)
