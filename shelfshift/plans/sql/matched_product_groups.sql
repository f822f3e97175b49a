-- Each matched SKU with the smallest SKU that a chain of matches reaches.
-- uses: mirrored_matches
WITH RECURSIVE reached(sku_id, other) AS (
    SELECT sku_id1, sku_id1 FROM mirrored_matches
    UNION
    SELECT sku_id2, other FROM reached JOIN mirrored_matches ON sku_id1 = sku_id WHERE other < sku_id2
), labelled AS (
    SELECT sku_id, min(other) AS group_id FROM reached GROUP BY sku_id
), sizes AS (
    SELECT group_id, count(DISTINCT sku_id) AS group_skus, count(DISTINCT pop_vender_id1) AS group_shops
    FROM labelled JOIN mirrored_matches ON sku_id1 = sku_id GROUP BY group_id
)
SELECT * FROM labelled JOIN sizes USING (group_id)
