-- SKU and brand switching, filed by date and category.
-- uses: order_switching_sku, order_switching_brand
SELECT * EXCLUDE (item_third_cate_cd), DATE '2017-07-31' AS dt, item_third_cate_cd AS cid3
FROM (SELECT * FROM order_switching_sku UNION ALL SELECT * FROM order_switching_brand)
