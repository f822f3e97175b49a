-- The whole-number selling price, or else the rival's.
-- uses: extract_orders
WITH sales AS (
    SELECT *, count(*) AS copies FROM extract_orders GROUP BY ALL
), own AS (
    SELECT item_third_cate_cd, item_sku_id AS sku_id,
           (sum(round(100 * before_prefr_amount)::BIGINT) // (100 * sum(sale_qtty::BIGINT)))::BIGINT AS mean_price
    FROM sales GROUP BY ALL
    HAVING sum(copies) FILTER (sale_ord_tm IS NOT NULL) > 2 AND sum(sale_qtty) <> 0 AND count(before_prefr_amount) > 0
), rival AS (
    SELECT item_third_cate_cd, sku_id, trunc(arg_max(rival_price, row_seq))::BIGINT AS mean_price
    FROM candidate_skus WHERE dt = DATE '2017-07-31' AND web_id = 2 AND rival_price IS NOT NULL GROUP BY ALL
)
SELECT *, 'orders' AS price_source FROM own
UNION ALL
SELECT *, 'rival' FROM rival ANTI JOIN own USING (item_third_cate_cd, sku_id)
