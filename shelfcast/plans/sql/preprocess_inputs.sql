-- uses: day_features, hierarchy_rollup
SELECT lvl, id, day, CASE WHEN day <= 1913 THEN units END AS units, sell_price, day_of_year, num_events, snap_all
FROM day_features LEFT JOIN hierarchy_rollup USING (lvl, id, day)
