-- The lines that go into baskets, with their basket's number.
-- uses: variant_lines, variant_item_lines
WITH customers AS (
    SELECT scope, user_id FROM variant_lines WHERE user_id <> '-1'
    GROUP BY ALL HAVING count(DISTINCT parent_sale_ord_id) BETWEEN 2 AND 30
)
SELECT *, if(variant = 'full_price',
             dense_rank() OVER (PARTITION BY scope, user_id ORDER BY sale_ord_tm, parent_sale_ord_id),
             dense_rank() OVER (PARTITION BY scope, user_id ORDER BY sale_day)) AS seq
FROM variant_item_lines SEMI JOIN customers USING (scope, user_id)
WHERE sale_qtty > 0 AND before_prefr_amount > 0 AND (variant <> 'full_price' OR (
    parent_sale_ord_id IS NOT NULL
    AND 100 * round(100 * after_prefr_amount) >= 95 * round(100 * before_prefr_amount)))
