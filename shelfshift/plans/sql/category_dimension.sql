-- The last line of each level-3 code, with trimmed names and real nulls.
SELECT nullif(item_first_cate_cd, 'NULL') AS item_first_cate_cd,
       nullif(trim(item_first_cate_name, ' '), 'NULL') AS item_first_cate_name,
       nullif(item_second_cate_cd, 'NULL') AS item_second_cate_cd,
       nullif(trim(item_second_cate_name, ' '), 'NULL') AS item_second_cate_name,
       item_third_cate_cd,
       nullif(trim(item_third_cate_name, ' '), 'NULL') AS item_third_cate_name
FROM category_tree
WHERE item_third_cate_cd <> 'NULL'
QUALIFY line_no = max(line_no) OVER (PARTITION BY item_third_cate_cd)
