-- The base and the latest match snapshot, seen from both sides.
WITH kept AS (
    SELECT * FROM shop_sku_matches WHERE dt IN (DATE '2017-06-10', (SELECT max(dt) FROM shop_sku_matches))
)
SELECT sku_id1, sku_id2, pop_vender_id1, shop_name1, main_sku_id1, pop_vender_id2 FROM kept
UNION ALL
SELECT sku_id2, sku_id1, pop_vender_id2, shop_name2, main_sku_id2, pop_vender_id1 FROM kept
