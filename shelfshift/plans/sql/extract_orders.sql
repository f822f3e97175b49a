-- The year's valid order lines that have a category.
SELECT user_id, parent_sale_ord_id, item_sku_id, sale_ord_id, sale_ord_tm, sale_qtty,
       after_prefr_amount, before_prefr_amount, item_third_cate_cd
FROM order_lines
WHERE sale_ord_valid_flag = 1 AND item_third_cate_cd IS NOT NULL AND dt >= DATE '2016-08-01'
  AND sale_ord_dt BETWEEN DATE '2016-08-01' AND DATE '2017-07-31'
