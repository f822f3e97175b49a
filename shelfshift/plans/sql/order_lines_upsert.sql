-- The latest version of each order line.
SELECT sale_ord_id, item_sku_id, user_id, sale_ord_valid_flag, sale_qtty, before_prefr_amount,
       after_prefr_amount, min(dt) OVER line AS first_dt, dt
FROM order_lines
WINDOW line AS (PARTITION BY sale_ord_id, item_sku_id)
QUALIFY row_number() OVER (
    line ORDER BY dt DESC, sale_ord_valid_flag NULLS LAST, sale_qtty NULLS LAST,
                  before_prefr_amount NULLS LAST, after_prefr_amount NULLS LAST, user_id NULLS LAST) = 1
