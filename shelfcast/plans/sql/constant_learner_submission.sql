-- uses: constant_fits, nine_quantiles
PIVOT (
    SELECT lvl, concat_ws('_', id, quantile, split) AS id, h, greatest(0, mean + z * sigma_default) AS value
    FROM constant_fits, nine_quantiles, (VALUES ('validation'), ('evaluation')) splits(split), range(1, 29) steps(h)
    WHERE origin_day = 1913
) ON h IN (
    1 AS f1, 2 AS f2, 3 AS f3, 4 AS f4, 5 AS f5, 6 AS f6, 7 AS f7, 8 AS f8, 9 AS f9, 10 AS f10, 11 AS f11,
    12 AS f12, 13 AS f13, 14 AS f14, 15 AS f15, 16 AS f16, 17 AS f17, 18 AS f18, 19 AS f19, 20 AS f20,
    21 AS f21, 22 AS f22, 23 AS f23, 24 AS f24, 25 AS f25, 26 AS f26, 27 AS f27, 28 AS f28
) USING first(value)
