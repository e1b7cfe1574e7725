SELECT lvl::INT AS lvl,
       if(lvl = 11, regexp_replace(store_id, '_[0-9]+$', '') || '_' || item_id, item_id || '_' || store_id) AS id,
       wm_yr_wk, avg(sell_price) AS sell_price, count(*) AS n_prices
FROM weekly_prices, range(11, 13) levels(lvl)
WHERE isfinite(sell_price)
GROUP BY ALL
