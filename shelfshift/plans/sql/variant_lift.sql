-- The lift of items that share a basket.
-- uses: variant_baskets, variant_purchases
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY scope, item_id) AS n FROM variant_baskets
), checkouts AS (
    SELECT scope, count(DISTINCT parent_sale_ord_id) AS order_count FROM variant_purchases GROUP BY ALL
), pairs AS (
    SELECT scope, a.item_id AS from_item_id, b.item_id, count(*) AS pair_baskets,
           a.n AS from_baskets, b.n AS item_baskets
    FROM counted a JOIN counted b USING (scope, user_id, seq)
    WHERE a.item_id <> b.item_id
    GROUP BY ALL
)
SELECT *, pair_baskets * order_count / (from_baskets * item_baskets) AS lift,
       least((1 - lift * lift) / (1 + lift * lift), 0) AS ci
FROM pairs JOIN checkouts USING (scope)
