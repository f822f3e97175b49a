-- Mean rates within bounds that widen with a category's size.
-- uses: usable_rates
WITH moments AS (
    SELECT item_third_cate_cd, count(*) AS n, avg(rate) AS m, stddev_pop(rate) AS s FROM usable_rates GROUP BY ALL
), screened AS (
    SELECT item_third_cate_cd, item_sku_id, rate,
           m - s * CASE WHEN n < 500 THEN 1 WHEN n < 15000 THEN 1.25 WHEN n < 35000 THEN 1.75 ELSE 2 END
               AS lower_bound,
           m + s * CASE WHEN n < 500 THEN 2 WHEN n < 15000 THEN 2.25 ELSE 2.75 END AS upper_bound,
           rate > lower_bound + 1e-9 AND rate < upper_bound - 1e-9 AS kept
    FROM usable_rates JOIN moments USING (item_third_cate_cd)
)
SELECT item_third_cate_cd, item_sku_id, lower_bound, upper_bound, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS dropped_rows, avg(rate) FILTER (kept) AS profit_rate
FROM screened GROUP BY ALL
