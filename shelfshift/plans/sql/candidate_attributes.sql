-- The last value of five attributes per candidate.
-- uses: candidate_base
WITH latest AS (
    SELECT item_third_cate_cd, sku_id AS item_sku_id, attr_name, attr_value
    FROM sku_attributes WHERE dt = DATE '2017-07-31'
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY item_third_cate_cd, sku_id, attr_name)
)
SELECT item_third_cate_cd, item_sku_id,
       max(attr_value) FILTER (attr_name = '品牌') AS brand,
       max(attr_value) FILTER (attr_name = '细类') AS subclass,
       max(attr_value) FILTER (attr_name = '产地') AS origin,
       max(attr_value) FILTER (attr_name = '包装') AS packing,
       max(TRY_CAST(attr_value AS DOUBLE))
           FILTER (attr_name = '净含量' AND regexp_full_match(attr_value, ' *[0-9]+(\.[0-9]+)? *')) AS net_weight
FROM candidate_base LEFT JOIN latest USING (item_third_cate_cd, item_sku_id)
GROUP BY ALL
