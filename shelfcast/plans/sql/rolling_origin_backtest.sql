-- uses: constant_fits, hierarchy_rollup, nine_quantiles
SELECT origin_day, variance_mode, lvl, count(DISTINCT id) AS n_series, avg(greatest(q * e, (q - 1) * e) / scale) AS loss
FROM (
    SELECT *, units - greatest(0, mean + z * if(variance_mode = 'default', sigma_default, sigma_inverse)) AS e
    FROM constant_fits JOIN hierarchy_rollup USING (lvl, id), nine_quantiles,
         (VALUES ('default'), ('inverse')) modes(variance_mode)
    WHERE scale > 0 AND day - origin_day BETWEEN 1 AND 28
)
GROUP BY ALL
