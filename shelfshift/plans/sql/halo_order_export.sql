-- A year of self-operated lines as they come back from text.
SELECT if(s.item_first_cate_cd IN ('1316', '1319', '1320', '12259', '911'),
          '1316_1319_1320_12259_911', replace(s.item_first_cate_cd, chr(0), 's')) AS cover,
       replace(user_id, chr(0), 's') AS user_id, parent_sale_ord_id, item_sku_id, sale_ord_id,
       sale_ord_tm::DATE AS sale_day, sale_qtty, after_prefr_amount,
       replace(s.item_first_cate_cd, chr(0), 's') AS item_first_cate_cd,
       replace(s.item_second_cate_cd, chr(0), 's') AS item_second_cate_cd,
       replace(s.item_third_cate_cd, chr(0), 's') AS item_third_cate_cd
FROM order_lines o
JOIN (SELECT DISTINCT * FROM sku_snapshots WHERE dt = DATE '2017-04-18') s USING (item_sku_id)
WHERE sale_ord_valid_flag = 1 AND pop_vender_id = '' AND o.user_id <> '' AND s.item_first_cate_cd IS NOT NULL
  AND o.dt >= DATE '2016-07-31' AND sale_ord_tm::DATE BETWEEN DATE '2016-07-31' AND DATE '2017-07-31'
  AND NOT regexp_matches(
      concat(o.user_id, s.item_first_cate_cd, s.item_second_cate_cd, s.item_third_cate_cd), '[\t\r\n]')
