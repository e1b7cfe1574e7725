-- uses: forecast_moment_alignment, usable_quantiles, nine_quantiles, series_scale_profile, hierarchy_rollup
SELECT model, origin_day, lvl, id, h, quantile, if(model = 'network', given * wt, given) AS value, units AS actual, wt
FROM (
    SELECT 'gaussian' AS model, origin_day, lvl, id, h, origin_day + h AS day, quantile,
           greatest(0, mean + z * sigma) AS given
    FROM forecast_moment_alignment, nine_quantiles WHERE status = 'ok'
    UNION ALL
    SELECT 'network', origin_day, lvl, id, h, origin_day + h, quantile, scaled_quantiles[k]
    FROM usable_quantiles, nine_quantiles
) JOIN series_scale_profile USING (lvl, id) JOIN hierarchy_rollup USING (lvl, id, day)
WHERE wt > 0
