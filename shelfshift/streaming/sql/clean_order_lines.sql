-- Each complete valid line once. Of versions that arrive in one batch, the smallest is kept.
SELECT * FROM (
    SELECT replace(user_id, chr(0), 's') AS user_id, parent_sale_ord_id, item_sku_id, sale_ord_id,
           sale_ord_tm::DATE AS sale_day, sale_qtty, after_prefr_amount
    FROM order_lines WHERE sale_ord_valid_flag = 1
)
WHERE user_id IS NOT NULL AND parent_sale_ord_id IS NOT NULL AND sale_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, parent_sale_ord_id, item_sku_id, sale_ord_id, sale_day
    ORDER BY sale_qtty NULLS LAST, after_prefr_amount NULLS LAST) = 1
