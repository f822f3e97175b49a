-- The matrix, filled and cleaned.
-- uses: attribute_matrix, attribute_profile
SELECT item_third_cate_cd, sku_id, web_id, attr_name,
       string_split(string_split(replace(filled, '其他', '其它'), '#$')[-1], '/')[1] AS attr_value, was_missing
FROM (
    SELECT item_third_cate_cd, sku_id, web_id, attr_name, attr_value IS NULL AS was_missing,
           coalesce(attr_value, CASE WHEN attr_name = '品牌' THEN '缺失'
                                     WHEN null_fraction < 0.25 THEN mode_value ELSE '其它' END) AS filled
    FROM attribute_matrix JOIN attribute_profile USING (item_third_cate_cd, attr_name)
)
