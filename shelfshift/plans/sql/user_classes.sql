-- Customer classes per category.
-- uses: classes_by_level
SELECT cover, code AS item_third_cate_cd, * EXCLUDE (depth, cover, code) FROM classes_by_level WHERE depth = 3
