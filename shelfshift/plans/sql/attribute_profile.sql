-- Gaps and the most frequent value of each attribute.
-- uses: attribute_matrix
SELECT item_third_cate_cd, attr_name, count(*) AS sku_count,
       count(*) FILTER (attr_value IS NULL) / count(*) AS null_fraction,
       count(DISTINCT attr_value) AS distinct_values,
       first(attr_value ORDER BY frequency DESC, attr_value) AS mode_value
FROM (
    SELECT *, count(attr_value) OVER (PARTITION BY item_third_cate_cd, attr_name, attr_value) AS frequency
    FROM attribute_matrix
)
GROUP BY ALL
