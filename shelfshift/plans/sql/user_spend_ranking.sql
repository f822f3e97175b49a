-- Customers by yearly spend within a cover.
-- uses: halo_order_cents
WITH running AS (
    SELECT *, rank() OVER (PARTITION BY cover ORDER BY total DESC) AS sales_rank,
           sum(total) OVER (PARTITION BY cover ORDER BY total DESC, user_id) AS so_far
    FROM (SELECT cover, user_id, sum(cents) AS total FROM halo_order_cents GROUP BY ALL)
)
SELECT cover, user_id, total / 100 AS total_net_sales, sales_rank, so_far / 100 AS cum_net_sales,
       if(peak > 0, so_far / peak, NULL) AS cum_share, peak > 0 AND 5 * so_far <= 4 * peak AS is_primary
FROM (SELECT *, max(so_far) OVER (PARTITION BY cover) AS peak FROM running)
