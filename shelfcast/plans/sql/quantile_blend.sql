-- uses: quantile_archive
SELECT origin_day, lvl, id, h, n_models,
       ordered[1] AS q005, ordered[2] AS q025, ordered[3] AS q165, ordered[4] AS q250, ordered[5] AS q500,
       ordered[6] AS q750, ordered[7] AS q835, ordered[8] AS q975, ordered[9] AS q995
FROM (
    SELECT origin_day, lvl, id, h, n_models, list_sort(list(value)) AS ordered
    FROM (SELECT origin_day, lvl, id, h, quantile, count(*)::INT AS n_models, greatest(0, avg(value)) AS value
          FROM quantile_archive GROUP BY ALL)
    GROUP BY ALL
)
