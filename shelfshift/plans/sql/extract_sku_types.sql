-- The current SKUs as they come back from unquoted text.
-- uses: current_skus
SELECT item_sku_id, nullif(regexp_replace(sku_name, '[\t\r\n]', ' ', 'g'), '') AS sku_name,
       sku_status_cd, wt, spu_id,
       regexp_replace(item_third_cate_cd, '[\t\r\n]', ' ', 'g') AS item_third_cate_cd, dt,
       CASE WHEN type_code = 10 THEN 'self' WHEN type_code BETWEEN 1 AND 9 THEN 'pop' ELSE 'other' END AS sku_type
FROM current_skus
WHERE item_third_cate_cd <> ''
