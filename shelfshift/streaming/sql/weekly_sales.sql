-- Each SKU's sales and selling days per week.
SELECT item_sku_id, ((sale_day - DATE '2016-08-01') // 7 + 1)::INT AS week_no, sum(n)::BIGINT AS line_count,
       sum(units) AS sale_qtty, sum(sold)::DOUBLE AS sale_amount, (count(*) FILTER (sold > 0))::INT AS selling_days
FROM (
    SELECT item_sku_id, sale_ord_tm::DATE AS sale_day, count(*) AS n, coalesce(sum(sale_qtty), 0) AS units,
           coalesce(sum(before_prefr_amount::DECIMAL(18, 2)), 0) AS sold
    FROM order_lines WHERE sale_ord_valid_flag = 1 AND sale_ord_tm >= TIMESTAMP '2016-08-01' GROUP BY ALL
)
GROUP BY ALL
