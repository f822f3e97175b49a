-- One row per session, channel and day.
-- uses: shopping_views
SELECT session_id, bs, request_dt, count(*) AS views, count(DISTINCT sku_id) AS skus,
       count(DISTINCT nullif(pop_vender_id, '')) AS shops,
       min(request_tm) AS first_view, max(request_tm) AS last_view
FROM shopping_views WHERE request_dt IS NOT NULL GROUP BY ALL
