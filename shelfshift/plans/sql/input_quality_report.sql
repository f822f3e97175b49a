-- Faulty order and view rows per load day.
-- uses: current_skus
WITH feed AS (
    SELECT 'order_lines' AS table_name, dt, copies, sale_ord_tm AS happened, item_sku_id, item_third_cate_cd,
           user_id IS NULL OR user_id = '-1' AS anonymous
    FROM (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL)
    UNION ALL
    SELECT 'page_views', dt, copies, request_tm, sku_id, item_third_cate_cd,
           user_log_acct IS NULL OR session_id IS NULL
    FROM (SELECT *, count(*) AS copies FROM page_views GROUP BY ALL)
)
SELECT table_name, f.dt, sum(copies)::BIGINT AS row_count,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       sum(if(f.dt > happened::DATE, copies, 0))::BIGINT AS late_rows,
       sum(if(happened IS NULL, copies, 0))::BIGINT AS untimed_rows,
       sum(if(anonymous, copies, 0))::BIGINT AS anonymous_rows,
       sum(if(s.item_sku_id IS NULL, copies, 0))::BIGINT AS unknown_sku_rows,
       sum(if(s.item_sku_id IS NOT NULL AND s.item_third_cate_cd IS DISTINCT FROM f.item_third_cate_cd,
              copies, 0))::BIGINT AS misfiled_rows
FROM feed f LEFT JOIN current_skus s ON f.item_sku_id = s.item_sku_id
GROUP BY ALL
