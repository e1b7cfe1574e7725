-- uses: price_upsert
SELECT regexp_replace(store_id, '_[0-9]+$', '') AS state_id, item_id, wm_yr_wk, avg(sell_price) AS sell_price,
       count(*) AS n_stores, count(line_id) AS n_corrected
FROM price_upsert GROUP BY ALL HAVING n_corrected > 0
