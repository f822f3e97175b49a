-- The SKUs within the first 80% of each scope's quantity.
-- uses: variant_lines
SELECT scope, item_sku_id, sale_qtty, row_number() OVER best_first AS sales_place,
       sum(sale_qtty) OVER best_first AS so_far, sum(sale_qtty) OVER (PARTITION BY scope) AS total
FROM (SELECT scope, item_sku_id, coalesce(sum(sale_qtty), 0) AS sale_qtty FROM variant_lines GROUP BY ALL)
WINDOW best_first AS (PARTITION BY scope ORDER BY sale_qtty DESC, item_sku_id)
QUALIFY total > 0 AND 5 * so_far <= 4 * total
