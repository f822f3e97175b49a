-- The spend that moves between all known users' consecutive daily baskets.
WITH items AS (
    SELECT item_third_cate_cd, user_id, sale_ord_tm::DATE AS sale_day, item_sku_id, sum(before_prefr_amount) AS amount
    FROM order_lines
    WHERE sale_ord_valid_flag = 1 AND item_third_cate_cd IS NOT NULL AND sale_ord_tm IS NOT NULL
      AND user_id <> '-1' AND sale_qtty > 0 AND before_prefr_amount > 0
    GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY item_third_cate_cd, user_id ORDER BY sale_day) AS seq,
           sum(amount) OVER (PARTITION BY item_third_cate_cd, user_id, sale_day) AS total
    FROM items
)
SELECT item_third_cate_cd, a.item_sku_id AS from_item_id, b.item_sku_id AS item_id, count(*) AS transitions,
       sum(a.amount / a.total * b.amount / b.total * (a.total + b.total)) AS spendswitch
FROM numbered a JOIN numbered b USING (item_third_cate_cd, user_id)
WHERE b.seq = a.seq + 1
GROUP BY ALL
