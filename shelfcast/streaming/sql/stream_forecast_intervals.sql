-- uses: forecast_moment_alignment, nine_quantiles
SELECT origin_day, lvl, id, h, greatest(0, mean - z * sigma) AS lower_bound, greatest(0, mean) AS median,
       greatest(0, mean + z * sigma) AS upper_bound
FROM forecast_moment_alignment, nine_quantiles WHERE status = 'ok' AND quantile = '0.975'
