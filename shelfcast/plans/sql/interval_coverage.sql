-- uses: quantile_archive
SELECT model, lvl, interval_pct, count(*) AS n_points, count(*) FILTER (actual < low) AS n_below,
       count(*) FILTER (actual > high) AS n_above, avg((actual BETWEEN low AND high)::INT) AS coverage,
       avg((high - low) / wt) AS mean_scaled_width
FROM (
    SELECT model, origin_day, lvl, id, h, actual, wt, abs(200 * quantile::DOUBLE - 100)::INT AS interval_pct,
           min(value) AS low, max(value) AS high
    FROM quantile_archive WHERE quantile <> '0.500' GROUP BY ALL
)
GROUP BY ALL
