-- uses: daily_revenue
SELECT lvl, id, wm_yr_wk, sum(units)::BIGINT AS units, sum(unpriced_units)::BIGINT AS unpriced_units,
       round(sum(revenue), 6) AS revenue
FROM daily_revenue GROUP BY ALL
