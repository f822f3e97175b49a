-- The lines of the variants of order switching, each under a `scope` of variant, category and subclass.
-- uses: scope_order_lines, level4_members, merged_order_lines
SELECT {'variant': variant, 'category': item_third_cate_cd, 'subclass': subclass} AS scope, *
FROM (
    SELECT unnest(['sku', 'brand', 'full_price']) AS variant, '' AS subclass, * FROM scope_order_lines
    UNION ALL
    SELECT unnest(['level4', 'brand_level4']), subclass, l.*
    FROM scope_order_lines l JOIN level4_members USING (item_third_cate_cd, item_sku_id)
    WHERE sku_type = 'self'
    UNION ALL
    SELECT 'merged', '', * FROM merged_order_lines
)
