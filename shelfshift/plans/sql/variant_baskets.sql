-- One row per basket and item.
-- uses: variant_purchases
SELECT *, sum(amount) OVER (PARTITION BY scope, user_id, seq) AS basket_amount
FROM (
    SELECT scope, user_id, seq, min(sale_day) AS sale_day, min(parent_sale_ord_id) AS parent_sale_ord_id,
           item_id, sum(sale_qtty) AS sale_qtty, sum(before_prefr_amount) AS amount
    FROM variant_purchases GROUP BY ALL
)
