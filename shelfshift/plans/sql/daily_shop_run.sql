-- Each shop's rows in the three similarity tables after two run dates.
-- uses: shopping_views, shop_spu_overlap_daily, volume_neighbours
WITH runs AS (
    SELECT unnest([DATE '2017-07-31', DATE '2017-08-01']) AS run_date
), seen AS (
    SELECT run_date, v.* FROM runs JOIN shopping_views v ON v.dt BETWEEN run_date - 91 AND run_date - 1
    SEMI JOIN shop_snapshots s ON s.dt = run_date AND vender_id = pop_vender_id AND top_cid1 IS NOT NULL
)
SELECT 'shop_substitution_daily' AS result_name, run_date AS dt, a.pop_vender_id AS vender_id,
       count(DISTINCT b.pop_vender_id) AS row_count, count(*) AS value_sum
FROM seen a JOIN seen b USING (run_date, session_id, bs, request_dt, item_third_cate_cd) GROUP BY ALL
UNION ALL
SELECT 'shop_spu_overlap_daily', run_date - 1, pop_vender_id1, count(*), sum(match_spu_num)::BIGINT
FROM shop_spu_overlap_daily, runs GROUP BY ALL
UNION ALL
SELECT 'shop_volume_similarity_daily', dt, vender_id, count(*), sum(similar_vender_gmv_rank)::BIGINT
FROM volume_neighbours JOIN runs ON dt = run_date - 1 WHERE shop_dt = dt GROUP BY ALL
