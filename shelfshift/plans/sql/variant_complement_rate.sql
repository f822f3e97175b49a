-- The complement rate of items in scope that share a basket.
-- uses: variant_baskets, variant_items, variant_theil_index
WITH kept AS (SELECT * FROM variant_baskets SEMI JOIN variant_items USING (scope, item_id))
SELECT scope, a.item_id AS from_item_id, b.item_id, count(*) AS baskets,
       sum(comp_index * 2 * a.amount * b.amount / a.basket_amount) / sum(a.amount + b.amount) AS cr
FROM kept a JOIN kept b USING (scope, user_id, seq) JOIN variant_theil_index USING (scope, user_id)
WHERE a.item_id <> b.item_id
GROUP BY ALL
