-- The spend that moves between the items of consecutive baskets.
-- uses: variant_baskets
SELECT scope, a.item_id AS from_item_id, b.item_id, count(*) AS transitions,
       sum(a.amount) AS from_amount, sum(b.amount) AS amount,
       sum(a.amount / a.basket_amount * b.amount / b.basket_amount * (a.basket_amount + b.basket_amount))
           AS spendswitch
FROM variant_baskets a JOIN variant_baskets b USING (scope, user_id)
WHERE b.seq = a.seq + 1
GROUP BY ALL
