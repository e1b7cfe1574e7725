-- uses: series_scale_profile, series_days, scaled_lag_dataset
WITH targets AS (
    SELECT lvl, id, count(*) AS n, count(DISTINCT units) AS n_distinct
    FROM series_days WHERE day BETWEEN first_sale + 4 AND 1913 GROUP BY ALL
), pooled AS (
    SELECT lvl, id, count_if(split = 'train') AS train, count_if(split = 'validation') AS validation,
           count_if(split = 'evaluation') AS evaluation
    FROM scaled_lag_dataset GROUP BY ALL
)
SELECT lvl, id, coalesce(n, 0)::INT AS n_labels,
       CASE WHEN first_sale_day IS NULL OR first_sale_day > 1913 THEN 'zero' WHEN n IS NULL THEN 'short'
            WHEN n_distinct = 1 THEN 'flat' ELSE 'model' END AS series_model,
       coalesce(train, 0)::INT AS n_train, coalesce(validation, 0)::INT AS n_validation,
       coalesce(evaluation, 0)::INT AS n_evaluation,
       CASE WHEN first_sale_day IS NULL THEN 'never_sold' WHEN wt = 0 THEN 'zero_scale'
            WHEN n_validation < 28 THEN 'too_recent' ELSE 'model' END AS network_model
FROM series_scale_profile LEFT JOIN targets USING (lvl, id) LEFT JOIN pooled USING (lvl, id)
