-- The candidates that have a booked profit rate or get a predicted one.
-- uses: profit_features, profit_rate_labels, sku_observed_profit
WITH products AS (
    SELECT DISTINCT item_third_cate_cd, sku_id AS item_sku_id, web_id FROM profit_features
), labelled AS (
    SELECT * FROM products SEMI JOIN profit_rate_labels USING (item_third_cate_cd, item_sku_id) WHERE web_id = 0
)
SELECT item_third_cate_cd, sku_id AS item_sku_id FROM candidate_skus WHERE dt <= DATE '2017-07-31'
INTERSECT (
    SELECT item_third_cate_cd, item_sku_id FROM sku_observed_profit WHERE profit_rate IS NOT NULL
    UNION
    SELECT item_third_cate_cd, item_sku_id FROM products SEMI JOIN labelled USING (item_third_cate_cd)
    WHERE web_id <> 0
)
