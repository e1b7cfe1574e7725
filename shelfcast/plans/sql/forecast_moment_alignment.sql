SELECT origin_day, lvl, id, h, mean, variance, sqrt(if(status = 'ok', variance, NULL)) AS sigma, status
FROM (
    SELECT origin_day, lvl, id, h::INT AS h, if(isfinite(means[h]), means[h], NULL) AS mean,
           if(isfinite(variances[h]), variances[h], NULL) AS variance,
           CASE WHEN m.id IS NULL THEN 'no_mean_row' WHEN v.id IS NULL THEN 'no_variance_row'
                WHEN mean IS NULL OR variance IS NULL THEN 'missing_value'
                WHEN variance < 0 THEN 'negative_variance' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT * FROM past_means) m
    FULL JOIN (SELECT DISTINCT * FROM past_variances) v USING (origin_day, lvl, id), range(1, 29) steps(h)
)
