-- uses: constant_fits
SELECT lvl, id, mean, l2, if(f.sigma_default < 1e-9, 0, f.sigma_default) AS sigma_default,
       if(f.sigma_inverse < 1e-9, 0, f.sigma_inverse) AS sigma_inverse,
       f.sigma_default < f.sigma_inverse / 2 AS collapsed
FROM constant_fits f WHERE origin_day = 1913 AND l2 IS NOT NULL
