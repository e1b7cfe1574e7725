SELECT DISTINCT * FROM past_quantiles
WHERE len(scaled_quantiles) = 9 AND len([x FOR x IN scaled_quantiles IF isfinite(x)]) = 9
