-- Summed profit over summed sales, per candidate and per category.
-- uses: candidate_base, ledger_rows
WITH sums AS (
    SELECT item_third_cate_cd, item_sku_id, coalesce(sum(round(100 * net_profit)), 0) AS earned,
           coalesce(sum(round(100 * gmv)), 0) AS sold
    FROM ledger_rows GROUP BY ALL
), categories AS (
    SELECT item_third_cate_cd, sum(earned) / nullif(sum(sold), 0) AS category_rate FROM sums GROUP BY ALL
)
SELECT item_third_cate_cd, item_sku_id, category_rate,
       if(earned = 0 AND sold = 0, 0, coalesce(earned / nullif(sold, 0), category_rate)) AS margin_rate
FROM candidate_base
LEFT JOIN sums USING (item_third_cate_cd, item_sku_id) LEFT JOIN categories USING (item_third_cate_cd)
