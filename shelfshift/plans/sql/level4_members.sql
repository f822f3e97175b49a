-- Each SKU's last subclass, and the number of SKUs that share it.
SELECT *, count(*) OVER (PARTITION BY item_third_cate_cd, subclass) AS scope_skus
FROM (
    SELECT item_third_cate_cd, sku_id AS item_sku_id, attr_value AS subclass
    FROM sku_attributes
    WHERE dt = DATE '2017-07-31' AND attr_name = '细类' AND attr_value <> ''
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY item_third_cate_cd, sku_id)
)
