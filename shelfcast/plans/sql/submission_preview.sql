-- uses: rescaled_quantile_submission
SELECT origin_day, row_number() OVER (PARTITION BY origin_day ORDER BY id LIKE '%evaluation', id, lvl) AS position,
       count(*) OVER (PARTITION BY origin_day) AS n_rows, * EXCLUDE (origin_day)
FROM rescaled_quantile_submission
QUALIFY position <= 25 OR position > n_rows - 25
