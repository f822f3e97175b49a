-- The year's ledger rows under their SKU's current category.
-- uses: current_skus
SELECT item_third_cate_cd, item_sku_id, gmv, net_profit
FROM profit_loss p JOIN current_skus USING (item_sku_id)
WHERE p.dt BETWEEN DATE '2016-08-01' AND DATE '2017-07-31' AND item_third_cate_cd IS NOT NULL
