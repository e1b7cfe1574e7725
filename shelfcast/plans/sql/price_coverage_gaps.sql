-- uses: series_scale_profile, calendar_days, series_weekly_prices, hierarchy_rollup
SELECT lvl, id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT wm_yr_wk)::INT AS n_weeks,
       coalesce(sum(units), 0)::BIGINT AS units_sold, max(day) > 1913 AS in_horizon
FROM (
    SELECT lvl, id, day, wm_yr_wk, units, day - row_number() OVER (PARTITION BY lvl, id ORDER BY day) AS run
    FROM series_scale_profile JOIN calendar_days ON day >= first_sale_day
    LEFT JOIN series_weekly_prices USING (lvl, id, wm_yr_wk) LEFT JOIN hierarchy_rollup USING (lvl, id, day)
    WHERE lvl >= 11 AND sell_price IS NULL
)
GROUP BY lvl, id, run
