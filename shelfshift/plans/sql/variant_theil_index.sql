-- Each customer's normalised Theil index over the scope's items.
-- uses: variant_baskets, variant_items
WITH spend AS (
    SELECT scope, user_id, item_id, n, sum(amount) AS amount
    FROM variant_baskets
    JOIN (SELECT *, count(*) OVER (PARTITION BY scope) AS n FROM variant_items) USING (scope, item_id)
    GROUP BY ALL
), customers AS (
    SELECT scope, user_id, count(*) AS items_bought, n AS scope_items,
           sum(w * ln(n * w)) / nullif(ln(n), 0) AS theil
    FROM (SELECT *, amount / sum(amount) OVER (PARTITION BY scope, user_id) AS w FROM spend)
    GROUP BY scope, user_id, n
)
SELECT *, (1 - 2 * theil) / (2 * theil * theil - 2 * theil + 1) AS comp_index FROM customers
