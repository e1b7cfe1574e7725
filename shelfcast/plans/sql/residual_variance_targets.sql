-- uses: mean_points
SELECT origin_day, lvl, id, h, units - mean AS residual,
       min(nullif(pow(units - mean, 2), 0)) OVER (PARTITION BY origin_day, lvl, id) / 2 AS l2,
       ln(pow(residual, 2) + l2) AS log_target
FROM mean_points
