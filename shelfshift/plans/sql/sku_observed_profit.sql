-- Mean net profit and mean rate per SKU.
-- uses: ledger_rows
SELECT item_third_cate_cd, item_sku_id, count(*) AS row_count, avg(net_profit) AS net_profit,
       avg(100 * net_profit / nullif(gmv, 0)) AS profit_rate
FROM ledger_rows GROUP BY ALL
