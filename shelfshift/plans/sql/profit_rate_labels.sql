-- Plain and trimmed mean rates per SKU.
-- uses: usable_rates
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY item_sku_id ORDER BY rate DESC) AS place,
           count(*) OVER (PARTITION BY item_sku_id) AS n,
           count(*) OVER (PARTITION BY item_third_cate_cd) AS category_rows
    FROM usable_rates
)
SELECT item_third_cate_cd, item_sku_id, count(*) AS usable_rows, avg(rate) AS plain_rate,
       avg(rate) FILTER (CASE WHEN n <= 4 THEN true WHEN n <= 12 THEN place BETWEEN 2 AND n - 1
                              ELSE place BETWEEN 3 AND n - 3 END) AS trimmed_rate,
       if(max(category_rows) > 5000, trimmed_rate, plain_rate) AS profit_rate
FROM placed
GROUP BY item_third_cate_cd, item_sku_id
HAVING abs(profit_rate) >= 1e-9
