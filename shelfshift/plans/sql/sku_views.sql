-- 91 days of logged-in views of self and marketplace SKUs in their current category.
-- uses: shopping_views, current_skus
SELECT item_third_cate_cd, user_log_acct, session_id, bs, request_dt, item_sku_id, type_code
FROM shopping_views v JOIN current_skus s USING (item_third_cate_cd)
WHERE sku_id = item_sku_id AND type_code BETWEEN 1 AND 10
  AND v.dt BETWEEN DATE '2017-05-02' AND DATE '2017-07-31'
  AND user_log_acct IS NOT NULL AND request_dt IS NOT NULL
