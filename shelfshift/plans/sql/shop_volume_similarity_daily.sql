-- Volume similarity of one report date.
-- uses: shop_volume_backfill
SELECT * EXCLUDE (dt) FROM shop_volume_backfill WHERE dt = DATE '2017-07-31'
