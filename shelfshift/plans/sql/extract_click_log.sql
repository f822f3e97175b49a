-- 91 days of shopping views with their session key.
-- uses: shopping_views
SELECT sku_id AS item_sku_id, user_log_acct, request_dt, session_id || bs AS session_id, pop_vender_id,
       item_first_cate_cd, item_second_cate_cd, item_third_cate_cd
FROM shopping_views
WHERE dt BETWEEN DATE '2017-05-02' AND DATE '2017-07-31'
