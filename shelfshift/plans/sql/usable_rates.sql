-- The rates of plausible ledger rows.
-- uses: ledger_rows
SELECT item_third_cate_cd, item_sku_id, 100 * net_profit / gmv AS rate
FROM ledger_rows WHERE gmv > 1 AND net_profit < gmv AND net_profit <> 0
