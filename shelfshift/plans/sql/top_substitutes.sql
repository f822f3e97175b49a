-- The five other SKUs on sale that each SKU is viewed with most.
-- uses: log_switching_sku, current_skus
SELECT p.item_third_cate_cd, src_item_id,
       (row_number() OVER (PARTITION BY src_item_id ORDER BY page_views_switch DESC, dst_item_id))::INT AS place,
       dst_item_id, if(type_code = 10, 'self', 'pop') AS dst_sku_type, switching_prob
FROM log_switching_sku p JOIN current_skus ON item_sku_id = dst_item_id
WHERE src_item_id <> dst_item_id AND sku_status_cd = 3001
QUALIFY place <= 5
