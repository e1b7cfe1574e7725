-- uses: quantile_archive, nine_quantiles
SELECT *, greatest(q * (actual - value), (q - 1) * (actual - value)) / wt AS loss
FROM quantile_archive JOIN nine_quantiles USING (quantile)
