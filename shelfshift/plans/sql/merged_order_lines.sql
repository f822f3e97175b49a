-- The lines of each group of sibling categories that holds both their own category and their SKU's.
-- uses: extract_orders, current_skus, sibling_groups
SELECT merged_cate_cd AS item_third_cate_cd, user_id, parent_sale_ord_id, item_sku_id,
       if(type_code = 10, 'self', 'pop') AS sku_type, sale_ord_tm, sale_ord_tm::DATE AS sale_day,
       ((sale_day - DATE '2016-08-01') // 7 + 1)::INT AS week_no,
       sale_qtty, before_prefr_amount, after_prefr_amount
FROM extract_orders o JOIN current_skus s USING (item_sku_id)
JOIN (SELECT DISTINCT merged_cate_cd, members, unnest(members) AS member FROM sibling_groups)
  ON member = o.item_third_cate_cd
WHERE list_contains(members, s.item_third_cate_cd)
  AND type_code BETWEEN 1 AND 10 AND sale_ord_tm::DATE BETWEEN DATE '2016-08-01' AND DATE '2017-07-31'
