SELECT item_id, wm_yr_wk, avg(sell_price) FILTER (state = 'AV') AS price_av,
       avg(sell_price) FILTER (state = 'KE') AS price_ke, avg(sell_price) FILTER (state = 'ZO') AS price_zo
FROM (SELECT *, regexp_replace(store_id, '_[0-9]+$', '') AS state FROM weekly_prices)
WHERE isfinite(sell_price) AND state IN ('AV', 'KE', 'ZO')
GROUP BY ALL
