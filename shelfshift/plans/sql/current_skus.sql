-- One row per SKU on the end date.
SELECT DISTINCT * FROM sku_snapshots WHERE dt = DATE '2017-07-31'
