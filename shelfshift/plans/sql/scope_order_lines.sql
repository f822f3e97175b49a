-- The year's lines of self and marketplace SKUs in their current category.
-- uses: extract_orders, current_skus
SELECT item_third_cate_cd, user_id, parent_sale_ord_id, item_sku_id,
       if(type_code = 10, 'self', 'pop') AS sku_type, sale_ord_tm, sale_ord_tm::DATE AS sale_day,
       ((sale_day - DATE '2016-08-01') // 7 + 1)::INT AS week_no,
       sale_qtty, before_prefr_amount, after_prefr_amount
FROM extract_orders JOIN current_skus USING (item_third_cate_cd, item_sku_id)
WHERE type_code BETWEEN 1 AND 10 AND sale_ord_tm::DATE BETWEEN DATE '2016-08-01' AND DATE '2017-07-31'
