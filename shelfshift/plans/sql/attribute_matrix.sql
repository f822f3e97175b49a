-- Every attribute of a category for each SKU that has more than half of them.
-- uses: harmonised_attributes
WITH cells AS (
    SELECT item_third_cate_cd, sku_id, attr_name, max(attr_value) AS attr_value
    FROM harmonised_attributes WHERE attr_value IS NOT NULL GROUP BY ALL
), attributes AS (
    SELECT *, count(*) OVER (PARTITION BY item_third_cate_cd) AS width
    FROM (SELECT DISTINCT item_third_cate_cd, attr_name FROM cells)
), skus AS (
    SELECT item_third_cate_cd, sku_id, min(web_id) AS web_id,
           count(DISTINCT attr_name) FILTER (attr_value IS NOT NULL) AS filled
    FROM harmonised_attributes GROUP BY ALL
)
SELECT item_third_cate_cd, sku_id, web_id, attr_name, attr_value
FROM skus JOIN attributes USING (item_third_cate_cd) LEFT JOIN cells USING (item_third_cate_cd, sku_id, attr_name)
WHERE 2 * filled > width
