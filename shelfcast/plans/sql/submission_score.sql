-- uses: constant_fits, nine_quantiles, series_scale_profile, daily_revenue
WITH losses AS (
    SELECT lvl, id, avg(greatest(q * e, (q - 1) * e) / wt) AS loss
    FROM (
        SELECT *, units - greatest(0, mean + z * sigma_default) AS e
        FROM constant_fits JOIN series_scale_profile USING (lvl, id) JOIN daily_revenue USING (lvl, id), nine_quantiles
        WHERE origin_day = 1913 AND day > 1913 AND wt > 0
    )
    GROUP BY ALL
), weights AS (
    SELECT lvl, id, greatest(0, sum(revenue)) AS weight FROM daily_revenue WHERE day BETWEEN 1886 AND 1913 GROUP BY ALL
), levels AS (
    SELECT lvl, count(*) AS n_series, sum(weight * loss) / nullif(sum(weight), 0) AS weighted_loss,
           avg(loss) AS plain_loss
    FROM losses JOIN weights USING (lvl, id) GROUP BY ALL
)
SELECT * FROM levels
UNION ALL SELECT 0, sum(n_series)::BIGINT, avg(weighted_loss), avg(plain_loss) FROM levels
