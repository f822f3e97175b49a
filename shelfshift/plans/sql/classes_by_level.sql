-- Customer classes per level-3 code and per level-2 code.
-- uses: halo_order_cents, user_spend_ranking
WITH spend AS (
    SELECT cover, user_id, depth, code, sum(cents) AS part
    FROM (
        SELECT *, unnest([2, 3]) AS depth, unnest([item_second_cate_cd, item_third_cate_cd]) AS code
        FROM halo_order_cents WHERE item_third_cate_cd IS NOT NULL
    )
    WHERE code IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, nullif(round(100 * total_net_sales), 0)::HUGEINT AS whole
    FROM spend JOIN user_spend_ranking USING (cover, user_id)
)
SELECT depth, cover, code, user_id, part / 100 AS level3_net_sales, total_net_sales,
       part / whole AS category_share,
       CASE WHEN NOT is_primary THEN 'other'
            WHEN 20 * rank() OVER (peers ORDER BY part * 10_000_000_000_000_000_000_000_000 // whole DESC)
                 <= count(*) OVER peers THEN 'focus'
            ELSE 'primary' END AS user_class
FROM shares
WINDOW peers AS (PARTITION BY depth, cover, code, is_primary)
