-- uses: usable_quantiles
SELECT origin_day, lvl, id, h,
       len([k FOR k IN range(1, 9) IF scaled_quantiles[k + 1] < scaled_quantiles[k]])::INT AS n_crossings,
       len([x FOR x IN scaled_quantiles IF x < 0])::INT AS n_negative,
       ordered[1] AS q005, ordered[2] AS q025, ordered[3] AS q165, ordered[4] AS q250, ordered[5] AS q500,
       ordered[6] AS q750, ordered[7] AS q835, ordered[8] AS q975, ordered[9] AS q995
FROM (SELECT *, list_sort([greatest(x, 0) FOR x IN scaled_quantiles]) AS ordered FROM usable_quantiles)
