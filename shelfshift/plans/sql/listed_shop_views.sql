-- Timed and filed shopping views of the shops that are on a top list.
-- uses: shopping_views
SELECT dt, session_id, bs, request_dt, item_third_cate_cd, pop_vender_id
FROM shopping_views
WHERE request_dt IS NOT NULL AND item_third_cate_cd IS NOT NULL AND pop_vender_id IN (
    SELECT vender_id FROM shop_snapshots WHERE dt = DATE '2017-08-01' AND top_cid1 IS NOT NULL)
