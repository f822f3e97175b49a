-- Shops within ten ranks of each other in a shop's main groups: seven report dates, the top shops of two days.
WITH top_shops AS (
    SELECT DISTINCT dt AS shop_dt, vender_id FROM shop_snapshots
    WHERE dt IN (DATE '2017-07-30', DATE '2017-07-31') AND top_gmv > 0 AND top_cid1 IN (
        '1318', '6728', '1672', '9570', '1320', '6196', '1316',
        '12259', '1319', '6233', '6994', '9192', '9847', '12473')
), sales AS (
    SELECT report.dt, shop_dt, vender_id, cid3, brand_code, gmv::DECIMAL(18, 2) AS gmv
    FROM (SELECT DATE '2017-07-25' + n::INT AS dt FROM range(7) offsets(n)) report
    JOIN shop_gmv g ON g.dt BETWEEN report.dt - 31 AND report.dt JOIN top_shops USING (vender_id)
), sums AS (
    SELECT dt, shop_dt, 'cid3' AS mode, cid3 AS group_id, vender_id, sum(gmv) AS gmv FROM sales GROUP BY ALL
    UNION ALL
    SELECT dt, shop_dt, 'brand', brand_code, vender_id, sum(gmv) FROM sales GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY dt, shop_dt, mode, group_id ORDER BY gmv DESC) AS gmv_rank,
           gmv = max(gmv) OVER (PARTITION BY dt, shop_dt, mode, vender_id) AS is_main
    FROM sums WHERE gmv > 0 AND group_id IS NOT NULL
)
SELECT dt, a.vender_id, a.gmv_rank, b.vender_id AS similar_vender_id, b.gmv_rank AS similar_vender_gmv_rank,
       group_id, mode, shop_dt
FROM ranked a JOIN ranked b USING (dt, shop_dt, mode, group_id)
WHERE a.is_main AND a.vender_id <> b.vender_id AND abs(a.gmv_rank - b.gmv_rank) <= 10
