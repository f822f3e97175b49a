-- Each shop's products within the first 80% of its sales in May.
WITH sums AS (
    SELECT vender_id, main_sku_id, coalesce(sum(gmv::DECIMAL(18, 2)), 0) AS sold
    FROM shop_gmv
    WHERE dt BETWEEN DATE '2017-05-01' AND DATE '2017-05-31' AND main_sku_id IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT *, rank() OVER (PARTITION BY vender_id ORDER BY sold DESC) AS gmv_rank,
           sum(sold) OVER (PARTITION BY vender_id ORDER BY sold DESC, main_sku_id) AS so_far
    FROM sums
)
SELECT vender_id, main_sku_id, sold::DOUBLE AS spu_gmv, gmv_rank, so_far::DOUBLE / peak::DOUBLE AS gmv_share
FROM (SELECT *, max(so_far) OVER (PARTITION BY vender_id) AS peak FROM running)
WHERE sold > 0 AND 5 * so_far <= 4 * peak
