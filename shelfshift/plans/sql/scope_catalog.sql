-- A SKU scope and a brand scope per current category.
-- uses: current_skus
WITH tree AS (
    SELECT * FROM category_tree QUALIFY line_no = max(line_no) OVER (PARTITION BY item_third_cate_cd)
), described AS (
    SELECT coalesce(nullif(item_first_cate_cd, 'NULL'), '0') AS item_first_cate_cd,
           coalesce(nullif(item_second_cate_cd, 'NULL'), '0') AS item_second_cate_cd,
           item_third_cate_cd, 'all' AS self_pop, 'lvl3' AS scope_type,
           coalesce(nullif(trim(item_third_cate_name, ' '), 'NULL'), 'None') AS scope_desc,
           unnest(['sku', 'brand']) AS item_type
    FROM (SELECT DISTINCT item_third_cate_cd FROM current_skus WHERE item_third_cate_cd IS NOT NULL)
    LEFT JOIN tree USING (item_third_cate_cd)
)
SELECT concat_ws('_', item_first_cate_cd, item_second_cate_cd, item_third_cate_cd,
                 self_pop, scope_type, scope_desc, item_type) AS scope_id,
       *, DATE '2016-08-01' AS start_date, DATE '2017-07-31' AS end_date
FROM described
