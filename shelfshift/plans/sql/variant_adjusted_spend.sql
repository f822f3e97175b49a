-- Switched spend between items in scope, with both corrections.
-- uses: variant_switched_spend, variant_items, variant_complement_rate, variant_lift
SELECT scope, from_item_id, item_id, spendswitch, cr, spendswitch * (1 + cr) AS spendswitch_ca,
       ci, spendswitch * (1 + cr) * (1 + ci) AS spendswitch_ad
FROM (
    SELECT scope, from_item_id, item_id, spendswitch,
           if(scope.variant = 'full_price', 0, coalesce(cr, 0)) AS cr, coalesce(ci, 0) AS ci
    FROM variant_switched_spend
    SEMI JOIN variant_items USING (scope, item_id)
    SEMI JOIN (SELECT scope, item_id AS from_item_id FROM variant_items) USING (scope, from_item_id)
    LEFT JOIN variant_complement_rate USING (scope, from_item_id, item_id)
    LEFT JOIN variant_lift USING (scope, from_item_id, item_id)
)
