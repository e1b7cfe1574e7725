-- Each quantile's place in a list, label, level and standard normal value.
SELECT k, quantile, quantile::DOUBLE AS q, z::DOUBLE AS z
FROM (VALUES (1, '0.005', -2.5758293035489), (2, '0.025', -1.959963984540054), (3, '0.165', -0.974113877059309),
             (4, '0.250', -0.674489750196082), (5, '0.500', 0), (6, '0.750', 0.674489750196082),
             (7, '0.835', 0.974113877059309), (8, '0.975', 1.959963984540054), (9, '0.995', 2.5758293035489)
     ) levels(k, quantile, z)
