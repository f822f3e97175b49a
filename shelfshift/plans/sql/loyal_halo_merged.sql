-- The halo of each group of sibling categories, labelled with its members' codes.
-- uses: halo_order_cents, classes_by_level, sibling_groups, variant_probabilities
WITH spend AS (
    SELECT o.cover, item_second_cate_cd, o.user_id, item_sku_id, user_class, level3_net_sales, total_net_sales,
           sum(o.cents) AS sold
    FROM halo_order_cents o JOIN classes_by_level c
      ON depth = 2 AND c.cover = o.cover AND code = item_second_cate_cd AND c.user_id = o.user_id
    WHERE item_third_cate_cd IS NOT NULL GROUP BY ALL
), skus AS (
    SELECT cover, item_second_cate_cd, item_sku_id, merged_cate_cd, switching_prob, switching_prob ** 2 AS own, sold
    FROM (SELECT cover, item_second_cate_cd, item_sku_id, sum(sold) AS sold FROM spend GROUP BY ALL)
    JOIN sibling_groups USING (cover, item_second_cate_cd)
    LEFT JOIN (FROM variant_probabilities WHERE variant = 'merged' AND src_item_id = dst_item_id)
      ON item_third_cate_cd = merged_cate_cd AND src_item_id = item_sku_id
), weights AS (
    SELECT item_sku_id,
           coalesce(own, sum(own * sold) OVER siblings
                         / nullif(sum(sold) FILTER (own IS NOT NULL) OVER siblings, 0)) AS weight
    FROM skus WINDOW siblings AS (PARTITION BY cover, item_second_cate_cd)
), utility AS (
    SELECT *, nullif(level3_net_sales, 0) AS in_group, weight * (sold / 100) AS direct,
           direct / in_group * total_net_sales + (1 - direct / in_group) * direct AS f
    FROM spend JOIN weights USING (item_sku_id) WHERE user_class = 'focus'
), losses AS (
    SELECT item_sku_id, direct,
           if(abs(sum(f) OVER buyer) >= 1e-9,
              sum(direct) OVER buyer / in_group * f / sum(f) OVER buyer * total_net_sales, NULL) AS loss
    FROM utility WINDOW buyer AS (PARTITION BY cover, item_second_cate_cd, user_id)
), alphas AS (
    SELECT item_sku_id, sum(loss) / sum(direct) AS ratio FROM losses GROUP BY ALL HAVING abs(sum(direct)) >= 1e-9
), classed AS (
    SELECT item_sku_id AS sku, user_class, count(*) AS buyers, sum(sold) AS sold FROM spend GROUP BY ALL
), parents AS (
    SELECT merged_cate_cd,
           string_agg(coalesce(nullif(item_first_cate_cd, 'NULL'), '0'), '-' ORDER BY member) AS firsts,
           string_agg(coalesce(nullif(item_second_cate_cd, 'NULL'), '0'), '-' ORDER BY member) AS seconds
    FROM (SELECT DISTINCT merged_cate_cd, unnest(members) AS member FROM sibling_groups)
    LEFT JOIN (FROM category_tree QUALIFY line_no = max(line_no) OVER (PARTITION BY item_third_cate_cd))
      ON item_third_cate_cd = member
    GROUP BY ALL
)
SELECT cover AS halo_cover_cd, item_sku_id, switching_prob AS own_switching_prob,
       if(ratio > 1 AND f.sold > 0 AND f.sold + p.sold + o.sold > 0,
          (ratio * f.sold + p.sold + o.sold) / (f.sold + p.sold + o.sold), 1) AS halo_factor,
       coalesce(ratio, 1) AS alpha,
       f.buyers AS focus_user_num, f.sold / 100 AS focus_user_total_sales,
       f.sold / 100 / f.buyers AS avg_focus_user_sales,
       p.buyers AS primary_user_num, p.sold / 100 AS primary_user_total_sales,
       p.sold / 100 / p.buyers AS avg_primary_user_sales,
       o.buyers AS other_user_num, o.sold / 100 AS other_user_total_sales,
       o.sold / 100 / o.buyers AS avg_other_user_sales,
       (f.sold + p.sold + o.sold) / 100 AS sku_total_sales,
       firsts AS item_first_cate_cd, seconds AS item_second_cate_cd, merged_cate_cd AS item_third_cate_cd
FROM skus JOIN parents USING (merged_cate_cd) LEFT JOIN alphas USING (item_sku_id)
LEFT JOIN classed f ON f.sku = item_sku_id AND f.user_class = 'focus'
LEFT JOIN classed p ON p.sku = item_sku_id AND p.user_class = 'primary'
LEFT JOIN classed o ON o.sku = item_sku_id AND o.user_class = 'other'
