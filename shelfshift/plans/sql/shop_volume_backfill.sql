-- A week of volume similarity among the top shops of its last day.
-- uses: volume_neighbours
SELECT * EXCLUDE (shop_dt) FROM volume_neighbours WHERE shop_dt = DATE '2017-07-31'
