-- uses: series_scale_profile, usable_quantiles, nine_quantiles
PIVOT (
    SELECT origin_day, lvl, concat_ws('_', id, quantile, if(h <= 28, 'validation', 'evaluation')) AS id,
           (h - 1) % 28 + 1 AS step, scaled_quantiles[k] * wt AS value
    FROM (SELECT DISTINCT origin_day, lvl, id FROM past_quantiles) JOIN series_scale_profile USING (lvl, id)
    CROSS JOIN range(1, 57) steps(h) LEFT JOIN usable_quantiles USING (origin_day, lvl, id, h) CROSS JOIN nine_quantiles
) ON step IN (
    1 AS f1, 2 AS f2, 3 AS f3, 4 AS f4, 5 AS f5, 6 AS f6, 7 AS f7, 8 AS f8, 9 AS f9, 10 AS f10, 11 AS f11,
    12 AS f12, 13 AS f13, 14 AS f14, 15 AS f15, 16 AS f16, 17 AS f17, 18 AS f18, 19 AS f19, 20 AS f20,
    21 AS f21, 22 AS f22, 23 AS f23, 24 AS f24, 25 AS f25, 26 AS f26, 27 AS f27, 28 AS f28
) USING first(value)
