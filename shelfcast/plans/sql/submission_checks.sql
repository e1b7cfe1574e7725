-- uses: gaussian_submission, rescaled_quantile_submission
SELECT model, origin_day, substr(name, 2)::INT AS h, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(*) FILTER (value < 0) AS n_negative, min(value) AS min_value, max(value) AS max_value,
       bool_and(coalesce(value >= 0, false)) AS all_non_negative
FROM (SELECT 'gaussian' AS model, * FROM gaussian_submission
      UNION ALL SELECT 'network', * FROM rescaled_quantile_submission)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^f\d+$')))
GROUP BY ALL
