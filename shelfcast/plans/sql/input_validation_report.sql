-- uses: history_cells
SELECT 'null_key_rows' AS check_name, count(*) AS n_found FROM unit_history WHERE dept_id || cat_id || state_id IS NULL
UNION ALL SELECT 'null_cells', count(*) FROM history_cells WHERE units IS NULL
UNION ALL SELECT 'negative_cells', count(*) FROM history_cells WHERE units < 0
UNION ALL SELECT 'never_sold_rows', count(*) FROM unit_history ANTI JOIN history_cells ON id = row_id AND units > 0
UNION ALL SELECT 'missing_price_rows', count(*) FROM weekly_prices WHERE isfinite(sell_price) IS NOT TRUE
UNION ALL SELECT 'non_positive_price_rows', count(*) FROM weekly_prices WHERE isfinite(sell_price) AND sell_price <= 0
UNION ALL SELECT 'unknown_week_rows', count(*) FROM weekly_prices ANTI JOIN retail_calendar USING (wm_yr_wk)
UNION ALL SELECT 'repeated_price_keys', count(*)
          FROM (SELECT 1 FROM weekly_prices GROUP BY store_id, item_id, wm_yr_wk HAVING count(*) > 1)
UNION ALL SELECT 'unknown_price_pairs', count(DISTINCT (item_id, store_id))
          FROM weekly_prices ANTI JOIN unit_history USING (item_id, store_id)
UNION ALL SELECT 'unpriced_pairs', count(*) FROM unit_history ANTI JOIN weekly_prices USING (item_id, store_id)
UNION ALL SELECT 'unpriced_weeks', count(DISTINCT wm_yr_wk)
          FROM retail_calendar ANTI JOIN weekly_prices USING (wm_yr_wk)
