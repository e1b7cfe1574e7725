-- uses: history_cells, calendar_days, series_members
SELECT lvl, id, day, wm_yr_wk, coalesce(sum(units), 0) AS units,
       coalesce(sum(units) FILTER (price IS NULL), 0) AS unpriced_units, coalesce(sum(units * price), 0) AS revenue
FROM history_cells JOIN calendar_days USING (day)
LEFT JOIN (SELECT item_id, store_id, wm_yr_wk, avg(sell_price) AS price
           FROM weekly_prices WHERE isfinite(sell_price) GROUP BY ALL) USING (item_id, store_id, wm_yr_wk)
JOIN series_members USING (row_id)
GROUP BY ALL
