-- Matched products per shop pair, against those of the first shop.
-- uses: mirrored_matches
WITH kept AS (
    SELECT * FROM mirrored_matches WHERE pop_vender_id1 IS NOT NULL AND pop_vender_id2 IS NOT NULL
), shops AS (
    SELECT pop_vender_id1 AS id, min(shop_name1) AS shop_name, count(DISTINCT main_sku_id1) AS spu_num,
           (SELECT min(shop_url) FROM shop_snapshots
            WHERE dt = DATE '2017-07-31' AND vender_id = pop_vender_id1) AS url
    FROM kept GROUP BY pop_vender_id1
), pairs AS (
    SELECT pop_vender_id1, pop_vender_id2, count(DISTINCT main_sku_id1) AS match_spu_num FROM kept GROUP BY ALL
)
SELECT pop_vender_id1, a.shop_name AS shop_name1, a.url AS shop_url_1,
       pop_vender_id2, b.shop_name AS shop_name2, b.url AS shop_url_2,
       match_spu_num, a.spu_num, match_spu_num / nullif(a.spu_num, 0) AS overlap_ratio
FROM pairs JOIN shops a ON a.id = pop_vender_id1 JOIN shops b ON b.id = pop_vender_id2
