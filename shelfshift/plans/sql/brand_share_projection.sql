-- Equal brand shares, passed on twelve times.
-- uses: order_switching_brand
WITH RECURSIVE brands AS (
    SELECT DISTINCT item_third_cate_cd, unnest([src_item_id, dst_item_id]) AS brand_id FROM order_switching_brand
), moves AS (
    SELECT b.*, coalesce(dst_item_id, brand_id) AS next_id, coalesce(switching_prob, 1) AS p
    FROM brands b LEFT JOIN order_switching_brand s
      ON s.item_third_cate_cd = b.item_third_cate_cd AND src_item_id = brand_id
), shares(step, item_third_cate_cd, brand_id, held) AS (
    SELECT 0, *, 1 / count(*) OVER (PARTITION BY item_third_cate_cd) FROM brands
    UNION ALL
    SELECT step + 1, item_third_cate_cd, next_id, sum(held * p)
    FROM shares JOIN moves USING (item_third_cate_cd, brand_id) WHERE step < 12 GROUP BY ALL
)
SELECT item_third_cate_cd, brand_id, sum(if(step = 1, held, 0)) AS share_1, sum(if(step = 12, held, 0)) AS share_12
FROM shares GROUP BY ALL
