-- uses: series_weekly_prices, calendar_days
SELECT lvl, id, day, wm_yr_wk, sell_price FROM series_weekly_prices JOIN calendar_days USING (wm_yr_wk)
