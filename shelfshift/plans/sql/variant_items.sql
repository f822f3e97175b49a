-- Items with positive sales, ten weeks with sales, and a place in some later basket.
-- uses: variant_item_lines, variant_baskets
SELECT scope, item_id, sum(sold)::DOUBLE AS sale_amount,
       count(DISTINCT week_no) FILTER (sold > 0) AS weeks_with_sales
FROM (
    SELECT scope, item_id, week_no, sale_day, coalesce(sum(before_prefr_amount::DECIMAL(18, 2)), 0) AS sold
    FROM variant_item_lines GROUP BY ALL
) SEMI JOIN (SELECT * FROM variant_baskets WHERE seq >= 2) USING (scope, item_id)
GROUP BY scope, item_id
HAVING sale_amount > 0 AND weeks_with_sales >= 10
