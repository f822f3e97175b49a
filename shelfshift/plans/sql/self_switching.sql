-- Each SKU's probability of being bought again.
-- uses: order_switching_sku
SELECT item_third_cate_cd, src_item_id AS item_sku_id, switching_prob AS selfswitching
FROM order_switching_sku WHERE src_item_id = dst_item_id
