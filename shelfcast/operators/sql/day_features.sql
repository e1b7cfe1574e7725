-- The features of every series and calendar day that do not depend on sales.
-- uses: known_series, calendar_features, series_weekly_prices
SELECT lvl, id, c.* EXCLUDE (wm_yr_wk),
       CASE state_id WHEN 'AV' THEN snap_av WHEN 'KE' THEN snap_ke WHEN 'ZO' THEN snap_zo ELSE snap_all END AS snap,
       sell_price
FROM known_series CROSS JOIN calendar_features c LEFT JOIN series_weekly_prices USING (lvl, id, wm_yr_wk)
