-- uses: stream_daily_units, usable_quantiles, known_series, series_scale_profile
SELECT item_id, store_id, day, origin_day, units, scaled_quantiles[9] * wt AS upper_bound
FROM (SELECT *, origin_day + h AS day FROM usable_quantiles WHERE lvl = 12
      QUALIFY origin_day = max(origin_day) OVER (PARTITION BY id, origin_day + h))
JOIN known_series USING (lvl, id) JOIN series_scale_profile USING (lvl, id)
JOIN stream_daily_units USING (item_id, store_id, day)
WHERE wt > 0 AND units > upper_bound
