-- One version of each exported line.
-- uses: halo_order_export
SELECT * FROM halo_order_export
QUALIFY row_number() OVER (
    PARTITION BY user_id, parent_sale_ord_id, item_sku_id, sale_ord_id, sale_day
    ORDER BY sale_qtty NULLS LAST, after_prefr_amount NULLS LAST) = 1
