-- Each shop's sales per category in every 32-day window.
SELECT vender_id, cid3, dt + ahead::INT AS window_end, count(*) AS row_count,
       sum(gmv::DECIMAL(18, 2))::DOUBLE AS gmv
FROM (SELECT *, unnest(range(32)) AS ahead FROM shop_gmv WHERE cid3 IS NOT NULL AND gmv IS NOT NULL)
GROUP BY ALL
